"""The Structured Streaming job that lands the message feed.

One query deduplicates the feed by message id, validates each message once
and appends it to a landing table partitioned by ``status``: 'valid' rows carry the parsed line fields and
'invalid' rows the payload as delivered and the reason. The line table and the
quarantine table are the two partitions, read with partition pruning. The
query writes through Spark's file sink, whose commit log together with the
query checkpoint makes the output exactly-once: stopped at any point and
started again with the same checkpoint, it neither loses nor repeats a
message, whatever the batch boundaries.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.streaming.feed import (
    LINE_COLUMNS, LINE_SCHEMA, QUARANTINE_COLUMNS, QUARANTINE_SCHEMA, classify, distinct_messages,
    read_feed_stream,
)

LANDING_COLUMNS = (*LINE_COLUMNS, "payload", "reason")
LANDING_SCHEMA = T.StructType(
    list(LINE_SCHEMA.fields)
    + [QUARANTINE_SCHEMA["payload"], QUARANTINE_SCHEMA["reason"], T.StructField("status", T.StringType(), True)]
)


@dataclass
class FeedTables:
    """Where the feed jobs keep their tables and checkpoints."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def state(self) -> str:
        return f"{self.root}/current_lines"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def landing_rows(classified: DataFrame) -> DataFrame:
    """Valid messages without their payload text; invalid ones with it."""
    valid = F.col("reason").isNull()
    return classified.select(
        *LINE_COLUMNS,
        F.when(~valid, F.col("payload")).alias("payload"),
        "reason",
        F.when(valid, "valid").otherwise("invalid").alias("status"),
    )


def start_feed_ingest(spark: SparkSession, feed_folder: str, tables: FeedTables, available_now: bool = True,
                      file_pattern: str | None = None,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing the feed files in ``feed_folder``."""
    source = read_feed_stream(spark, feed_folder, file_pattern, files_per_trigger)
    writer = (
        landing_rows(classify(distinct_messages(source)))
        .writeStream.format("parquet").outputMode("append").partitionBy("status")
        .option("path", tables.landing).option("checkpointLocation", tables.checkpoint("landing"))
        .queryName(f"feed_landing_{zlib.crc32(tables.root.encode()):08x}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries to finish and raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def ingest_feed(spark: SparkSession, feed_folder: str, tables: FeedTables,
                file_pattern: str | None = None) -> None:
    """Process every feed file present now, then stop."""
    await_all([start_feed_ingest(spark, feed_folder, tables, available_now=True,
                                 file_pattern=file_pattern)])


def read_lines(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The line table: one row per valid message."""
    return (spark.read.schema(LANDING_SCHEMA).parquet(tables.landing)
            .filter(F.col("status") == "valid").select(*LINE_COLUMNS))


def read_quarantine(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The quarantine table: one row per invalid message, with its reason."""
    return (spark.read.schema(LANDING_SCHEMA).parquet(tables.landing)
            .filter(F.col("status") == "invalid").select(*QUARANTINE_COLUMNS))


def stream_landed(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Every newly landed message (valid and invalid) as a stream."""
    return spark.readStream.schema(LANDING_SCHEMA).parquet(tables.landing)


def stream_lines(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The line table as a stream of newly landed valid messages."""
    return (spark.readStream.schema(LANDING_SCHEMA).parquet(tables.landing)
            .filter(F.col("status") == "valid").select(*LINE_COLUMNS))
