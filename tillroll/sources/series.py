"""The daily history-plus-forecast series delivered to BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.extract import ExtractError

SERIES_COLUMNS = (
    "scope", "date", "actual_revenue", "rolling_7d_avg", "order_count",
    "data_type", "forecast_revenue",
)

# The series as stored: order counts are whole numbers held in floats.
STORED_SERIES_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("actual_revenue", T.DoubleType(), True),
    T.StructField("rolling_7d_avg", T.DoubleType(), True),
    T.StructField("order_count", T.DoubleType(), True),
    T.StructField("data_type", T.StringType(), True),
    T.StructField("forecast_revenue", T.DoubleType(), True),
])

# The series as typed for readers: counts are whole numbers.
SERIES_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("actual_revenue", T.DoubleType(), True),
    T.StructField("rolling_7d_avg", T.DoubleType(), True),
    T.StructField("order_count", T.LongType(), True),
    T.StructField("data_type", T.StringType(), True),
    T.StructField("forecast_revenue", T.DoubleType(), True),
])


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored series by column name, as stored (counts as doubles)."""
    df = spark.read.parquet(path)
    absent = [c for c in SERIES_COLUMNS if c not in df.columns]
    if absent:
        raise ExtractError(f"series at {path} lacks declared columns: {absent}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_SERIES_SCHEMA.fields])


def whole_counts(df: DataFrame) -> DataFrame:
    """Turn the float order counts into whole numbers; fails on a fraction."""
    oc = F.col("order_count")
    whole = (
        F.when(oc.isNull(), F.lit(None).cast("bigint"))
        .when(oc == F.floor(oc), oc.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit("order_count is not whole: "), oc.cast("string"))))
    )
    return df.withColumn("order_count", whole)


def read_typed_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the series with its declared schema, counts as whole numbers."""
    return whole_counts(read_series(spark, path)).select(*SERIES_COLUMNS)
