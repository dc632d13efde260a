"""Reading the raw sales extract.

The extract is text exactly as the order system exported it. It is read with
a declared schema (no inference) and every missing-value token becomes null,
so later steps only ever see SQL NULL for "missing".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import normalize_name, null_missing_tokens

RAW_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales",
)

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[1:]]
)

# Columns the cleaning and forecasting jobs need, after renaming.
REQUIRED_COLUMNS = (
    "order_id", "order_date", "ship_date", "ship_mode", "segment", "region",
    "category", "sales",
)


class ExtractError(ValueError):
    """The extract does not have the declared columns."""


def null_tokens(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens into nulls in every text column."""
    return df.select(
        *[
            null_missing_tokens(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_raw_extract(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read a Parquet extract with its declared columns, tokens as nulls.

    The file's own schema is checked first (a footer read, no data) so that a
    missing column fails the job instead of silently reading as nulls.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    absent = [f.name for f in schema.fields if f.name not in found]
    if absent:
        raise ExtractError(f"extract at {path} lacks declared columns: {absent}")
    wrong = [f.name for f in schema.fields if found[f.name] != f.dataType]
    if wrong:
        raise ExtractError(f"extract at {path} has columns of another type: {wrong}")
    return null_tokens(spark.read.schema(schema).parquet(path))


def read_raw_csv(spark: SparkSession, path: str, infer: bool = False, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV extract, tokens as nulls.

    Every column is read as text; with ``infer`` each column is then cast to
    the type its values support (see ``infer_types``). Quotes are doubled
    inside quoted fields, as spreadsheet tools write them. Headers are kept as
    written, the same in every file; rename them with ``normalize_columns``.

    Large files are read in parts by many tasks, which needs one line per row. A quoted
    field that spans lines leaves an odd number of quotes on them and fails the job; files with such
    fields can be read with ``multi_line``, each by one task.
    """
    options = {"escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST"}
    header = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line).csv(path).columns
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
    if multi_line:
        df = spark.read.schema(schema).options(**options).option("header", True).option("multiLine", True).csv(path)
    else:
        df = _csv_lines(spark, path, header, options)
    df = null_tokens(df)
    return infer_types(df) if infer else df


def _csv_lines(spark: SparkSession, path: str, header: list[str], options: dict) -> DataFrame:
    """Parse each line on its own, leaving out blank lines and each file's header."""
    line = F.col("value")
    fields = ", ".join(f"c{place} string" for place in range(len(header)))
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    broken = F.raise_error(F.concat(F.lit("a quoted field spans lines, read the file with multi_line: "), F.left(line, F.lit(80))))
    whole = F.when(quotes % 2 == 0, line).otherwise(broken)
    rows = spark.read.text(path).filter(F.trim(line) != "").select(
        F.from_csv(whole, fields, {name: str(value) for name, value in options.items()}).alias("row"))
    is_header = F.lit(True)
    for place, name in enumerate(header):
        is_header &= F.col(f"row.c{place}").eqNullSafe(name)
    return rows.filter(~is_header).select(*(F.col(f"row.c{place}").alias(name) for place, name in enumerate(header)))


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to 'bigint' or 'double' when all of its values are
    whole or decimal numbers, as one distributed pass over the data decides."""
    from tillroll.operators.profiling import profile_types

    kinds = {r["column"]: r["type"] for r in profile_types(df).collect()}
    return df.select(*[
        F.col(f"`{c}`").cast(kinds[c]).alias(c) if kinds.get(c) in ("bigint", "double")
        and isinstance(df.schema[c].dataType, T.StringType) else F.col(f"`{c}`")
        for c in df.columns
    ])


def renamed_columns(names: list[str] | tuple[str, ...]) -> list[tuple[int, str, str]]:
    """(position, raw name, normalised name) for each header, 1-based."""
    return [(i + 1, n, normalize_name(n)) for i, n in enumerate(names)]


def check_no_collisions(names: list[str] | tuple[str, ...]) -> list[str]:
    """Normalised names; fails if two raw names normalise to the same name."""
    seen: dict[str, str] = {}
    out = []
    for raw in names:
        new = normalize_name(raw)
        if new in seen:
            raise ExtractError(f"columns {seen[new]!r} and {raw!r} both rename to {new!r}")
        seen[new] = raw
        out.append(new)
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column as ``normalize_name`` does; fails on a collision."""
    return df.toDF(*check_no_collisions(df.columns))


def header_check(names: list[str] | tuple[str, ...]) -> list[tuple[str, bool]]:
    """For each required column, whether exactly one renamed column has its name.

    Fails if two raw names rename to the same name.
    """
    renamed = check_no_collisions(names)
    return [(c, renamed.count(c) == 1) for c in REQUIRED_COLUMNS]
