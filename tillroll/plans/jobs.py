"""The refresh jobs: raw extract to clean sales table to forecast exports.

``clean_sales_job`` finds repeated rows with one shuffle and feeds the clean
table, the quarantine table and the audit counts from that one result.
``forecast_exports_job`` fixes one anchor date for all of its exports, reads
only the trailing window of the clean table (a literal date filter that
reaches the Parquet scan; the clean table is written sorted by order date
inside each file, so row-group statistics let the scan skip older rows), and
reduces the window in one pass to a small cube of (date, region, category)
partial sums; the daily history, the month x category table and the region summary
are all rolled up from that cube. ``daily_refresh`` runs both and publishes
every output at once.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import month_year_label
from tillroll.functions.money import exact_part, large_part, round_cents
from tillroll.operators import cleaning, timeseries
from tillroll.operators.features import FEATURE_COLUMNS
from tillroll.session import cut_lineage
from tillroll.sources.csv_io import read_typed_csv, write_csv
from tillroll.sources.extract import RAW_COLUMNS, ExtractError, read_raw_csv, read_raw_extract
from tillroll.sources.publish import Run, path_exists

log = logging.getLogger(__name__)

CLEAN_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), True)]
    + [T.StructField(c, T.DateType() if c in ("order_date", "ship_date") else T.StringType(), True)
       for c in RAW_COLUMNS[1:-1]]
    + [T.StructField("sales", T.DoubleType(), True)]
    + [T.StructField(c, t, True) for c, t in zip(FEATURE_COLUMNS, (
        T.IntegerType(), T.IntegerType(), T.StringType(), T.IntegerType(), T.StringType(), T.IntegerType(),
        T.StringType(), T.BooleanType(), T.IntegerType(), T.StringType(), T.StringType()))]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

QUARANTINE_SCHEMA = T.StructType([T.StructField("row_id", T.LongType(), True),
                                  T.StructField("reason", T.StringType(), True)])
# As stored: ``lines`` raw lines share each row (repeats of one row are one row).
STORED_QUARANTINE_SCHEMA = T.StructType(list(QUARANTINE_SCHEMA.fields) + [T.StructField("lines", T.LongType(), True)])

HISTORY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("actual_revenue", T.DoubleType()),
    T.StructField("order_count", T.LongType()), T.StructField("rolling_7d_avg", T.DoubleType()),
    T.StructField("data_type", T.StringType()), T.StructField("forecast_revenue", T.DoubleType()),
])
FORECAST_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("forecast_revenue", T.DoubleType()),
    T.StructField("data_type", T.StringType()),
])
COMBINED_SCHEMA = T.StructType([HISTORY_SCHEMA[c] for c in timeseries.COMBINED_COLUMNS])
MONTH_CATEGORY_SCHEMA = T.StructType([
    T.StructField("month_year", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("monthly_sales", T.DoubleType()),
])
REGION_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("total_sales", T.DoubleType()),
    T.StructField("order_count", T.LongType()), T.StructField("avg_order_value", T.DoubleType()),
])
EXPORTS = {
    "history": HISTORY_SCHEMA,
    "forecast": FORECAST_SCHEMA,
    "combined": COMBINED_SCHEMA,
    "month_category": MONTH_CATEGORY_SCHEMA,
    "region_summary": REGION_SCHEMA,
}


def _read_kind(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # A finished table without rows of a kind has no folder for it; any other missing folder is an error.
    if not path_exists(spark, path) and path_exists(spark, f"{path.rstrip('/').rpartition('/')[0]}/_SUCCESS"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean sales table as written by ``clean_sales_job``, in table order."""
    return _read_kind(spark, path, CLEAN_SCHEMA)


def read_quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by ``clean_sales_job``, one row per raw line."""
    stored = _read_kind(spark, path, STORED_QUARANTINE_SCHEMA)
    return cleaning.expand_counts(stored, "lines")


def write_export(df: DataFrame, path: str) -> None:
    write_csv(df, path, single_file=True)


@dataclass
class CleanOutputs:
    clean: str
    quarantine: str
    audit: dict


CLEANING_TABLE = "cleaning"


def conform_extract(raw: DataFrame) -> DataFrame:
    """Renamed headers and parsed dates, checked against the extract's columns;
    a text ``row_id`` (from CSV) becomes a whole number."""
    conformed = cleaning.conform(raw)
    absent = [c for c in RAW_COLUMNS if c not in conformed.columns]
    if absent:
        raise ExtractError(f"extract lacks columns: {absent}")
    if dict(conformed.dtypes)["row_id"] == "string":
        conformed = conformed.withColumn("row_id", F.col("row_id").cast("bigint"))
    return conformed


def cleaning_rows(raw: DataFrame, observed: Observation) -> DataFrame:
    """Clean rows and quarantine rows as one table, tagged by ``kind``.

    Each distinct row expands, in the same task, to its clean row (when it
    has every required value) and to its quarantine rows: 'missing_required',
    'bad_amount', and one 'duplicate' row standing for its k - 1 repeats
    (``lines`` = k - 1; ``read_quarantine_table`` lists them one by one). So
    one shuffle feeds both tables, and a hot group of repeats is one stored
    row. The audit counts are observed on the distinct rows as they pass.
    """
    copies = cleaning.flagged_copies(conform_extract(raw))
    counted = copies.observe(observed, *[c.alias(n) for n, c in
                                         cleaning.audit_measures(F.col(cleaning.LACKING)).items()])
    lacking, bad, n = F.col(cleaning.LACKING), F.col(cleaning.BAD_AMOUNT), F.col(cleaning.COPIES)

    def out(kind: str, reason: str | None, lines: int | Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(reason).cast("string").alias("reason"),
                        F.lit(lines).cast("bigint").alias("lines") if isinstance(lines, int) else
                        lines.cast("bigint").alias("lines"))

    outputs = F.array(
        F.when(~lacking, out("clean", None, 1)),
        F.when(lacking, out("quarantine", "missing_required", 1)),
        F.when(~lacking & bad, out("quarantine", "bad_amount", 1)),
        F.when(n > 1, out("quarantine", "duplicate", n - 1)),
    )
    expanded = counted.select("*", F.explode(F.filter(outputs, lambda o: o.isNotNull())).alias("_out"))
    is_clean = F.col("_out.kind") == "clean"
    return cleaning.add_features(cleaning.coerce_amount(expanded)).select(
        *[F.col(c) if c == "row_id" else F.when(is_clean, F.col(c)).alias(c) for c in CLEAN_COLUMNS],
        F.col("_out.reason").alias("reason"),
        F.when(~is_clean, F.col("_out.lines")).alias("lines"),
        F.col("_out.kind").alias("kind"),
    )


def write_cleaning_table(df: DataFrame, path: str) -> None:
    """Write clean and quarantine rows in one folder per kind, each file sorted
    by order date.

    The sort is local to each task (no shuffle). Parquet keeps min and max
    order dates per row group, so a filter on a recent date range skips the
    row groups of older dates in every file.
    """
    df.sortWithinPartitions("kind", "order_date").write.mode("errorifexists").partitionBy("kind").parquet(path)


def clean_sales_job(spark: SparkSession, raw: DataFrame, run: Run) -> CleanOutputs:
    """Write the clean sales table and the quarantine table; note the audit counts.

    One Spark job: the distinct rows are computed once and feed both tables,
    which land as the two ``kind`` folders of one written table.
    """
    folder = run.finished(CLEANING_TABLE)
    audit = run.noted("cleaning_audit")
    if folder is None or audit is None:
        observed = Observation("cleaning_audit")
        rows = cleaning_rows(raw, observed)
        if folder is None:
            folder = run.write(CLEANING_TABLE, rows, write_cleaning_table)
        else:
            # A run that stopped between the table and its counts only has to count again.
            rows.write.format("noop").mode("overwrite").save()
        audit = {k: int(v or 0) for k, v in observed.get.items()}
        run.note("cleaning_audit", audit)
    run.tables.pop(CLEANING_TABLE, None)
    outputs = CleanOutputs(f"{folder}/kind=clean", f"{folder}/kind=quarantine", audit)
    run.tables.update(clean_sales=outputs.clean, quarantine=outputs.quarantine)
    log.info("cleaning audit: %s", audit)
    return outputs


def window_cube(window: DataFrame) -> DataFrame:
    """Partial sums of the window per (date, region, category): exact revenue
    in cents, rows with an order id and rows with an amount."""
    return window.groupBy(F.col("order_date").alias("date"), "region", "category").agg(
        F.sum(exact_part("sales")).alias("revenue"),
        F.sum(large_part("sales")).alias("large_revenue"),
        F.count("order_id").alias("ids"),
        F.count("sales").alias("amounts"),
    )


def _revenue() -> F.Column:
    """Total revenue of a group of the cube's rows."""
    exact, large = F.sum("revenue").cast("double"), F.sum("large_revenue")
    return F.coalesce(exact, F.lit(0.0)) + F.coalesce(large, F.lit(0.0))


def exports_from_cube(cube: DataFrame, anchor: dt.date) -> dict[str, DataFrame]:
    """The five export tables from the window cube and the anchor date."""
    daily = cube.groupBy("date").agg(
        round_cents(_revenue()).alias("actual_revenue"),
        F.sum("ids").cast("bigint").alias("order_count"),
    )
    history = timeseries.history_rows(daily)
    forecast = timeseries.forecast_rows(timeseries.forecast_bases(daily, F.lit(anchor)))
    month_category = cube.groupBy(month_year_label(F.col("date")).alias("month_year"), "category").agg(
        round_cents(_revenue()).alias("monthly_sales"))
    total = _revenue()
    count = F.sum("amounts").cast("bigint")
    region = cube.groupBy("region").agg(
        round_cents(total).alias("total_sales"),
        count.alias("order_count"),
        round_cents(F.try_divide(total, count.cast("double"))).alias("avg_order_value"),
    )
    return {
        "history": history.select(*HISTORY_SCHEMA.names),
        "forecast": forecast.select(*FORECAST_SCHEMA.names),
        "combined": timeseries.combine_history_forecast(history, forecast),
        "month_category": month_category,
        "region_summary": region,
    }


def _window_cube(clean: DataFrame, anchor: dt.date) -> DataFrame:
    """The cube of the trailing window as of ``anchor``: literal bounds, so the
    filter reaches the Parquet scan."""
    day = F.col("order_date")
    return window_cube(clean.filter((day >= F.lit(timeseries.cutoff_date(anchor))) & (day <= F.lit(anchor))))


def forecast_tables(clean: DataFrame, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """The five export tables of clean sales as lazy DataFrames (empty
    without clean rows), for callers that write or combine them themselves."""
    anchor = as_of or timeseries.anchor_date(clean)
    if anchor is None:
        spark = clean.sparkSession
        return {name: spark.createDataFrame([], schema) for name, schema in EXPORTS.items()}
    return exports_from_cube(_window_cube(clean, anchor), anchor)


def forecast_of_lines(lines: DataFrame) -> DataFrame:
    """History and forecast of sales lines from any source, reading them once.

    ``lines``: order_date, order_id, region, category and sales in cents. No lines: no rows.
    """
    cube = cut_lineage(window_cube(lines))
    anchor = cube.agg(F.max("date")).first()[0]
    if anchor is None:
        return lines.sparkSession.createDataFrame([], COMBINED_SCHEMA)
    recent = cube.filter(F.col("date") >= F.lit(timeseries.cutoff_date(anchor)))
    return exports_from_cube(recent, anchor)["combined"]


def forecast_exports_job(spark: SparkSession, clean: DataFrame, run: Run, as_of: dt.date | None = None) -> dict[str, str]:
    """Write the history, forecast, combined, month x category and region exports.

    The anchor is computed once, so every export shares it; the small cube is
    kept in memory for the five concurrent writes.
    """
    anchor = as_of or timeseries.anchor_date(clean)
    if anchor is None:
        return write_exports(run, {name: spark.createDataFrame([], schema) for name, schema in EXPORTS.items()})
    cube = _window_cube(clean, anchor).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_exports(run, exports_from_cube(cube, anchor))
    finally:
        cube.unpersist()


def write_exports(run: Run, outputs: dict[str, DataFrame]) -> dict[str, str]:
    """Write the small export tables as concurrent Spark jobs, one file each."""
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = {name: pool.submit(run.write, name, df.coalesce(1), write_export) for name, df in outputs.items()}
        return {name: f.result() for name, f in futures.items()}


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_typed_csv(spark, path, EXPORTS[name])


def daily_refresh(spark: SparkSession, extract_path: str, out_root: str, run_id: str | None = None,
                  as_of: dt.date | None = None, csv: bool = False) -> DataFrame:
    """Clean the extract, build the exports and publish all of them at once.

    Pass the ``run_id`` of a stopped run to finish it: tables it completed are
    kept and the rest are written. ``csv`` reads a CSV extract with the
    export's headers. Returns the combined history and forecast.
    """
    run = Run(spark, out_root, run_id)
    raw = read_raw_csv(spark, extract_path) if csv else read_raw_extract(spark, extract_path)
    cleaned = clean_sales_job(spark, raw, run)
    clean = read_clean_table(spark, cleaned.clean)
    exports = forecast_exports_job(spark, clean, run, as_of)
    run.commit()
    return read_export(spark, exports["combined"], "combined")
