"""Compare a Spark query with its DuckDB reference SQL as multisets of rows."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("store_order_lines", "line_feed", "bi_daily_series")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def rows_of(seq) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in seq)


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    got = rows_of(spark_df.collect())
    want = rows_of(duck(data_dir).execute(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
