"""Figures over the message feed and the line state built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import MICROS, exact_sum
from tillroll.sources.publish import Run, batch_run_id, latest_manifest
from tillroll.streaming.feed import classify

# A message is late from 00:00 UTC on order_date + LATE_AFTER_DAYS: more than
# three full days after its order day ended.
LATE_AFTER_DAYS = 4


def daily_revenue(current: DataFrame) -> DataFrame:
    """Lines and exact revenue per order date and region of the current lines."""
    return current.groupBy("order_date", "region").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("sales", MICROS).alias("revenue"))


def late_lines(lines: DataFrame, allowance_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order date: upsert messages, those arriving late, and the exact
    revenue of the messages that arrived in time. ``lines`` holds one row per
    distinct valid message."""
    ups = lines.filter(F.col("op") == "upsert")
    deadline = F.timestamp_seconds(F.unix_date(F.date_add(F.col("order_date"), allowance_days)) * 86400)
    late = F.col("arrived_at") >= deadline
    return ups.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late_messages"),
        exact_sum(F.when(~late, F.col("sales")), MICROS).alias("on_time_revenue"),
    )


def arrival_windows(feed: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per tumbling window of arrival time: deliveries (repeats included),
    distinct messages, and distinct valid and invalid messages.

    Copies of a message share their arrival time, so each message falls in one
    window. Counting first per (window, message) and then per window keeps
    both steps plain hash aggregations, with no distinct aggregate.
    """
    parsed = classify(feed.select("msg_id", "topic_partition", "msg_offset", "arrived_at", "payload"))
    per_message = parsed.groupBy(F.window("arrived_at", width).start.alias("window_start"), "msg_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("reason").isNull()).alias("valid"))
    return per_message.groupBy("window_start").agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
    )


def deliveries_per_window(feed: DataFrame, width: str = "1 hour") -> DataFrame:
    """Rows of the feed, repeats included, per tumbling window of arrival time."""
    return feed.groupBy(F.window("arrived_at", width).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("deliveries"))


def messages_per_window(landed: DataFrame, width: str = "1 hour") -> DataFrame:
    """Distinct, valid and invalid messages per window, from the landing table
    (one row per distinct message, with its ``status``)."""
    valid = F.col("status") == "valid"
    return landed.groupBy(F.window("arrived_at", width).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(valid).alias("valid"), F.count_if(~valid).alias("invalid"))


def snapshots(counts: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the whole result of a complete-mode aggregation as a new version
    after every micro-batch (named after the batch, so a replay rewrites nothing)."""
    spark = counts.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        run = Run(spark, root, batch_run_id(spark, checkpoint, batch_id))
        run.write("counts", batch.coalesce(1))
        run.commit()

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_window_counts(feed_stream: DataFrame, landed_stream: DataFrame, root: str,
                        available_now: bool = True, width: str = "1 hour") -> list[StreamingQuery]:
    """Stream per-window delivery and message counts into two versioned tables.

    Both are complete-mode aggregations whose state is one row per window of
    arrival time, so it grows with the feed's time span, not its volume.
    """
    return [
        snapshots(deliveries_per_window(feed_stream, width), f"{root}/deliveries",
                  f"{root}/_checkpoints/deliveries", available_now),
        snapshots(messages_per_window(landed_stream, width), f"{root}/messages",
                  f"{root}/_checkpoints/messages", available_now),
    ]


def read_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest snapshot published under ``root`` (empty before the first)."""
    manifest = latest_manifest(spark, root)
    if manifest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(manifest["tables"]["counts"])


LATE_LINES_SCHEMA = "order_date date, messages bigint, late_messages bigint, on_time_revenue double"


def start_late_lines(lines_stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Stream ``late_lines`` over newly landed lines: a complete-mode
    aggregation whose state is one row per order date."""
    return snapshots(late_lines(lines_stream), root, f"{root}/_checkpoints/late_lines", available_now)


def read_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest per-window counts: deliveries, messages, valid and invalid."""
    deliveries = read_snapshot(spark, f"{root}/deliveries", "window_start timestamp, deliveries bigint")
    messages = read_snapshot(spark, f"{root}/messages",
                             "window_start timestamp, messages bigint, valid bigint, invalid bigint")
    return deliveries.join(messages, "window_start", "left").select(
        "window_start", "deliveries",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("messages", "valid", "invalid")])
