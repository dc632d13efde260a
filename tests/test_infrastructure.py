"""Row numbering, publishing, CSV round trips and plan shape."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.ranking import number_rows
from tillroll.plans import sales
from tillroll.sources import series as S
from tillroll.sources.csv_io import read_typed_csv, write_csv
from tillroll.sources.publish import Run, latest_manifest, published_path
from conftest import data_root


def test_number_rows_matches_sorting_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(20)}", rng.randrange(50), rng.choice(["a", "b", None]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, t string")
    got = number_rows(df, ["g"], [F.col("v").asc(), F.col("t").asc_nulls_last()], partitions=7).collect()
    seen = {}
    for r in got:
        seen.setdefault((r.g, r.v, r.t), []).append(r.row_number)
    expected = {}
    groups = {}
    for g, v, t in rows:
        groups.setdefault(g, []).append((v, t is None, t or ""))
    for g, vals in groups.items():
        for i, (v, is_null, t) in enumerate(sorted(vals)):
            expected.setdefault((g, v, None if is_null else t), []).append(i + 1)
    assert {k: sorted(v) for k, v in seen.items()} == expected


def test_publish_is_all_or_nothing_and_restartable(spark, scratch):
    root = os.path.join(scratch, "pub")
    first = Run(spark, root, "r1")
    first.write("t", spark.range(3))
    assert latest_manifest(spark, root) is None
    first.commit()
    assert spark.read.parquet(published_path(spark, root, "t")).count() == 3
    stopped = Run(spark, root, "r2")
    done = stopped.write("t", spark.range(5))
    assert spark.read.parquet(published_path(spark, root, "t")).count() == 3
    again = Run(spark, root, "r2")
    assert again.finished("t") == done
    again.write("t", spark.range(99))
    again.write("u", spark.range(1))
    again.note("counts", {"rows": 5})
    again.commit()
    manifest = latest_manifest(spark, root)
    assert manifest["run_id"] == "r2" and manifest["notes"]["counts"] == {"rows": 5}
    assert spark.read.parquet(published_path(spark, root, "t")).count() == 5


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up rows with commas, quotes, spaces, an empty text and nulls.
    rows = [
        ("a, b", dt.date(2024, 1, 1), 1.5, None, 3, ' "quoted" ', None),
        (" lead", None, None, 2.25, None, "", 1e-7),
        ("trail ", dt.date(2024, 2, 29), 12345678.91, 0.1, 0, "Historical", 12.0),
    ]
    df = spark.createDataFrame(rows, S.SERIES_SCHEMA)
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_typed_csv(spark, path, S.SERIES_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_daily_refresh_restart_gives_identical_outputs(spark, scratch):
    data_dir = f"{data_root()}/sf0.001"
    from tillroll.plans import jobs
    root = os.path.join(scratch, "refresh")
    first = jobs.daily_refresh(spark, f"{data_dir}/store_order_lines.parquet", root, run_id="a").collect()
    again = jobs.daily_refresh(spark, f"{data_dir}/store_order_lines.parquet", root, run_id="a").collect()
    fresh = jobs.daily_refresh(spark, f"{data_dir}/store_order_lines.parquet", root).collect()
    assert sorted(first) == sorted(again) == sorted(fresh)
    assert len(first) > 60


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark):
    data_dir = f"{data_root()}/sf0.001"
    for name in ("clean_sales", "history_window", "region_summary", "profile_types"):
        plan = _plan(getattr(sales, name)(spark, data_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_window_filter_reaches_the_scan(spark, scratch):
    data_dir = f"{data_root()}/sf0.001"
    from tillroll.plans import jobs
    run = Run(spark, os.path.join(scratch, "w"))
    out = jobs.clean_sales_job(spark, sales.raw_extract(spark, data_dir), run)
    clean = jobs.read_clean_table(spark, out.clean)
    window = clean.filter(F.col("order_date") >= F.lit(dt.date(2024, 7, 1))).select("order_date", "sales")
    plan = _plan(window)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    assert "ReadSchema: struct<order_date:date,sales:double>" in plan


def test_cleaning_job_tables_match_reference_sql(spark, scratch):
    from oracle import assert_same, duck
    from tillroll.plans import jobs, sales_sql
    data_dir = f"{data_root()}/odd"
    run = Run(spark, os.path.join(scratch, "clean"))
    out = jobs.clean_sales_job(spark, sales.raw_extract(spark, data_dir), run)
    assert_same(jobs.read_clean_table(spark, out.clean), sales_sql.CLEAN_SALES_SQL, data_dir)
    assert_same(jobs.read_quarantine_table(spark, out.quarantine), sales_sql.QUARANTINE_INVALID_LINES_SQL, data_dir)
    want = duck(data_dir).execute(sales_sql.CLEANING_AUDIT_SQL).fetchall()[0]
    assert tuple(out.audit[k] for k in ("rows_in", "duplicates_dropped", "missing_dropped", "rows_out")) == want


# A made-up extract in the export's CSV layout, headers as the order system writes them.
EXPORT_CSV = '''Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales
1,OR-1,04/01/2021,08/01/2021,Ground,CU-1,"Doe, Jo",Retail,Town,State,01234,Pacific,P-1,Apparel,Hats,"Hat ""Big""",10.005
2,OR-1,4/1/2021,8/1/2021,Ground,CU-1,"Doe, Jo",Retail,Town,State,01234,Pacific,P-2,Apparel,Hats,Cap,abc
2,OR-1,04/01/2021,08/01/2021,Ground,CU-1,"Doe, Jo",Retail,Town,State,01234,Pacific,P-2,Apparel,Hats,Cap,abc
3,OR-2,05/01/2021,,Pickup,CU-2,Ann,Business,City,State,99999,NA,P-3,Stationery,Pens,Pen,2
'''


def test_refresh_from_a_csv_extract_on_the_command_line(spark, scratch):
    from tillroll.plans import refresh
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w") as fh:
        fh.write(EXPORT_CSV)
    out = os.path.join(scratch, "out")
    refresh.main(["--extract", path, "--out", out])
    manifest = latest_manifest(spark, out)
    assert manifest["notes"]["cleaning_audit"] == {
        "rows_in": 4, "duplicates_dropped": 1, "missing_dropped": 1, "rows_out": 2}
    history = spark.read.option("header", True).csv(manifest["tables"]["history"]).collect()
    assert [(r.date, r.actual_revenue, r.order_count) for r in history] == [("2021-01-04", "10.01", "2")]


def test_empty_extract_refresh_writes_empty_tables(spark, scratch):
    from tillroll.plans import jobs
    from tillroll.sources.extract import RAW_SCHEMA
    path = os.path.join(scratch, "empty.parquet")
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(path)
    root = os.path.join(scratch, "refresh")
    assert jobs.daily_refresh(spark, path, root).count() == 0
    manifest = latest_manifest(spark, root)
    assert manifest["notes"]["cleaning_audit"] == {
        "rows_in": 0, "duplicates_dropped": 0, "missing_dropped": 0, "rows_out": 0}
    assert jobs.read_clean_table(spark, manifest["tables"]["clean_sales"]).count() == 0
    for name in jobs.EXPORTS:
        assert jobs.read_export(spark, manifest["tables"][name], name).count() == 0
