"""Approximate profiles against exact figures, type inference and the lazy export tables."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from oracle import assert_same
from tillroll.operators import cleaning, profiling
from tillroll.plans import jobs, sales, sales_sql
from tillroll.sources.extract import read_raw_csv


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_is_close_and_exact_when_small(spark, tables):
    clean = sales.clean(spark, f"{data_root()}/{tables}")
    approx = {r.column: r.approx_distinct for r in profiling.approx_distinct_values(clean).collect()}
    for col in profiling.APPROX_COLUMNS:
        exact = clean.select(col).filter(F.col(col).isNotNull()).distinct().count()
        if exact < 100:
            assert approx[col] == exact, col
        else:
            assert abs(approx[col] - exact) <= 0.05 * exact, col


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_quartiles_are_values_of_near_rank(spark, tables):
    clean = sales.clean(spark, f"{data_root()}/{tables}")
    got = profiling.profile_describe_approx(clean).first()
    exact = profiling.profile_describe(clean).first()
    assert (got["count"], got["mean"], got["std"], got["min"], got["max"]) == \
        (exact["count"], exact["mean"], exact["std"], exact["min"], exact["max"])
    values = sorted(r.sales for r in clean.select("sales").filter(F.col("sales").isNotNull()).collect())
    n = len(values)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        ranks = [i for i, v in enumerate(values) if round(v, 2) == got[name]]
        assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= 0.01 * n + 1, name


def test_describe_of_nothing(spark):
    empty = spark.createDataFrame([], "sales double")
    for fn in (profiling.profile_describe, profiling.profile_describe_approx):
        row = fn(empty).first()
        assert row["count"] == 0 and all(row[c] is None for c in ("mean", "std", "min", "p25", "p50", "p75", "max"))


def test_inferred_csv_types(spark, scratch):
    # Made-up rows: whole numbers with leading zeros, decimals with exponents, and text.
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as fh:
        fh.write("zip,amount,label,blank\n01234,1.5,a,\n00007,2e3,NA,NA\n,-.5,c,\n")
    df = read_raw_csv(spark, path, infer=True)
    assert dict(df.dtypes) == {"zip": "bigint", "amount": "double", "label": "string", "blank": "double"}
    assert sorted(r.zip for r in df.collect() if r.zip is not None) == [7, 1234]


def test_lazy_export_tables_equal_the_written_ones(spark, scratch):
    data_dir = f"{data_root()}/sf0.001"
    clean = cleaning.clean_sales(sales.raw_extract(spark, data_dir))
    tables = jobs.forecast_tables(clean)
    assert_same(tables["combined"], sales_sql.COMBINE_HISTORY_FORECAST_SQL, data_dir)
    assert_same(tables["region_summary"], sales_sql.REGION_SUMMARY_SQL, data_dir)
    assert_same(tables["month_category"], sales_sql.MONTHLY_CATEGORY_SALES_SQL, data_dir)
