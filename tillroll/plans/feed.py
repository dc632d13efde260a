"""Queries over the line feed, each a function of (spark, data_dir).

The feed is read as a stream; each entry point processes everything present
now (``availableNow``) into tables under a new folder in the session's
checkpoint folder and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import round_cents
from tillroll.plans import jobs, sales
from tillroll.session import scratch_dir
from tillroll.streaming import metrics
from tillroll.streaming.feed import read_feed_stream
from tillroll.streaming.ingest import (
    FeedTables, await_all, ingest_feed, read_lines, read_quarantine, stream_landed, stream_lines,
)
from tillroll.streaming.restatements import revenue_restatements as restated
from tillroll.streaming.upsert import STATE_SCHEMA, current_lines, read_state, start_upsert_stream

FEED = "line_feed"


def _ingested(spark: SparkSession, data_dir: str) -> FeedTables:
    tables = FeedTables(scratch_dir(spark, "feed"))
    ingest_feed(spark, data_dir.rstrip("/"), tables, file_pattern=f"{FEED}.parquet")
    return tables


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed with the streaming job and return the line table."""
    return read_lines(spark, _ingested(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed with the streaming job and return the rejected messages."""
    return read_quarantine(spark, _ingested(spark, data_dir))


def _merged(spark: SparkSession, data_dir: str) -> FeedTables:
    """Ingest the feed and stream its lines into the keyed state."""
    tables = _ingested(spark, data_dir)
    lines = stream_lines(spark, tables)
    await_all([start_upsert_stream(lines, tables.state, tables.checkpoint("state"))])
    return tables


def _current(spark: SparkSession, tables: FeedTables) -> DataFrame:
    state = read_state(spark, tables.state)
    return current_lines(state if state is not None else spark.createDataFrame([], STATE_SCHEMA))


def upsert_lines_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current line state merged from the feed by the streaming upsert job."""
    return _current(spark, _merged(spark, data_dir))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per order date and region of the newest merged state."""
    return metrics.daily_revenue(_current(spark, _merged(spark, data_dir)))


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and on-time messages per order date, kept by a streaming aggregation."""
    tables = _ingested(spark, data_dir)
    root = f"{tables.root}/late_lines"
    await_all([metrics.start_late_lines(stream_lines(spark, tables), root)])
    return metrics.read_snapshot(spark, root, metrics.LATE_LINES_SCHEMA)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed, then stream per-hour delivery and message counts."""
    tables = _ingested(spark, data_dir)
    feed_stream = read_feed_stream(spark, data_dir.rstrip("/"), f"{FEED}.parquet")
    root = f"{tables.root}/arrival_windows"
    await_all(metrics.start_window_counts(feed_stream, stream_landed(spark, tables), root))
    return metrics.read_window_counts(spark, root)


def with_feed_lines(clean: DataFrame, landed: DataFrame, current: DataFrame) -> DataFrame:
    """Sales lines of the extract, overruled by the feed: ``landed`` is all it delivered, ``current`` what came of it.

    A line that the feed has named counts as the feed's newest change says, and not at all if that deletes it.
    """
    columns = ["order_date", "order_id", "region", "category", "sales"]
    kept = clean.join(landed.select("row_id").distinct(), "row_id", "left_anti").select(*columns)
    return kept.unionByName(current.withColumn("sales", round_cents("sales")).select(*columns))


def forecast_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history and 60-day forecast from the clean extract and the feed's newest lines, corrections and deletions."""
    tables = _merged(spark, data_dir)
    lines = with_feed_lines(sales.clean(spark, data_dir), read_lines(spark, tables), _current(spark, tables))
    return jobs.forecast_of_lines(lines)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every order date after each day on which late lines, corrections or deletions changed it."""
    return restated(stream_ingest_lines(spark, data_dir))
