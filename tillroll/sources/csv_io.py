"""Headered CSV folders for BI tools, written so they read back unchanged.

Nulls are written as empty fields and empty text as ``""``; quotes inside a
field are doubled; leading and trailing spaces are kept (Spark trims them on
write unless told not to). Reading back binds columns by header name, never
by position, and fails on a malformed line instead of nulling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a CSV folder at a new path. ``single_file`` is for small summaries only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_OPTIONS).csv(path)


# Spark reads both an empty field and a quoted empty field as the null text;
# quoted empty fields are read as this marker first and turned back into "".
_EMPTY_MARK = "\u0000empty\u0000"


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with its declared schema."""
    df = (
        spark.read.schema(schema)
        .options(**{k: v for k, v in _OPTIONS.items() if k != "emptyValue"})
        .option("emptyValue", _EMPTY_MARK)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])
