"""Keeping the clean and the daily sales up to date as further extract files arrive.

Each micro-batch of files is cleaned by the rules of the cleaning job. Rows that came before, in the
same batch or any earlier one, are found by a hash of the whole row, looked up only among stored lines of
the same months, so nothing has to be kept in streaming state. The batch's new clean lines become one
more part of the clean table, and a new daily table is made from the last one and these lines. Both are
published by one commit: a batch that is stopped leaves no trace, and one that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import partial_sums, total_of_parts
from tillroll.operators import cleaning
from tillroll.plans.jobs import CLEAN_COLUMNS, CLEAN_SCHEMA, conform_extract
from tillroll.session import cut_lineage
from tillroll.sources.extract import RAW_SCHEMA, null_tokens
from tillroll.sources.publish import Run, batch_run_id, latest_manifest

KEY = ("order_date", "region", "category")
PART, DAILY = "clean-", "daily"
STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("row_hash", T.BinaryType())])
DAILY_SCHEMA = "order_date date, region string, category string, lines bigint, revenue double"


def _row_hash(columns: list[str]) -> Column:
    # JSON names the columns that have a value, so a null never looks like a text.
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _months(rows: DataFrame) -> list[dt.date]:
    return [r[0] for r in rows.select(F.trunc("order_date", "month")).distinct().collect()]


def _stored(spark: SparkSession, tables: dict[str, str]) -> DataFrame | None:
    parts = sorted(path for name, path in tables.items() if name.startswith(PART))
    return spark.read.schema(STORED_SCHEMA).parquet(*parts) if parts else None


def add_extract_rows(rows: DataFrame, root: str, run_id: str) -> None:
    """Add the raw extract lines ``rows`` to the tables under ``root``, as the run ``run_id``."""
    spark = rows.sparkSession
    manifest = latest_manifest(spark, root)
    tables = dict(manifest["tables"]) if manifest else {}
    part = f"{PART}{run_id}"
    if part in tables:
        return
    conformed = conform_extract(null_tokens(rows))
    distinct = cleaning.flagged_copies(conformed).filter(~F.col(cleaning.LACKING))
    fresh = cut_lineage(distinct.select(*conformed.columns, _row_hash(conformed.columns).alias("row_hash")))
    stored = _stored(spark, tables)
    if stored is not None:
        same_months = F.lit(False)
        for month in _months(fresh):
            same_months |= F.col("order_date").between(F.lit(month), F.last_day(F.lit(month)))
        fresh = fresh.join(stored.filter(same_months).select("row_hash"), "row_hash", "left_anti")
    clean = cleaning.finish(fresh).select(*STORED_SCHEMA.names)
    run = Run(spark, root, run_id)
    run.tables.update(tables)
    # Files hold neighbouring dates, so that later batches skip most of them; a busy day can span several.
    run.write(part, clean.repartitionByRange("order_date", "row_hash").sortWithinPartitions("order_date"))
    new = spark.read.schema(STORED_SCHEMA).parquet(run.tables[part])
    daily = new.groupBy(*KEY).agg(F.count(F.lit(1)).alias("lines"), *partial_sums("sales"))
    if DAILY in tables:
        daily = spark.read.parquet(tables[DAILY]).unionByName(daily).groupBy(*KEY).agg(
            F.sum("lines").alias("lines"), F.sum("exact").cast("decimal(38,2)").alias("exact"), F.sum("large").alias("large"))
    run.write(DAILY, daily)
    run.commit()


def read_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean sales of all files taken in so far."""
    manifest = latest_manifest(spark, root)
    stored = _stored(spark, manifest["tables"]) if manifest else None
    return spark.createDataFrame([], CLEAN_SCHEMA) if stored is None else stored.select(*CLEAN_COLUMNS)


def read_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines and exact revenue of all files taken in so far, by order date, region and category."""
    manifest = latest_manifest(spark, root)
    if manifest is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    daily = spark.read.parquet(manifest["tables"][DAILY])
    return daily.groupBy(*KEY).agg(F.sum("lines").alias("lines"), total_of_parts().alias("revenue"))


def start_incremental_refresh(spark: SparkSession, folder: str, root: str, file_pattern: str | None = None,
                              files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start taking in the Parquet extract files of ``folder`` that were not taken in before.

    ``available_now`` stops when all files present are in; otherwise the folder is looked at every minute.
    """
    checkpoint = f"{root}/_checkpoint"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        add_extract_rows(batch, root, batch_run_id(batch.sparkSession, checkpoint, batch_id))

    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(folder).writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
