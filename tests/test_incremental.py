"""The clean and daily sales stay right however the extract arrives."""

import random

import pytest

from conftest import data_root
from made_up import extract
from oracle import assert_same, rows_of
from tillroll.plans import incremental, sales, sales_sql


def take_in(spark, folder, root, **options):
    incremental.start_incremental_refresh(spark, folder, root, **options).awaitTermination()


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_and_order_gives_the_tables_of_one_run(spark, scratch, seed):
    data_dir = f"{data_root()}/odd"
    rows = spark.read.parquet(f"{data_dir}/store_order_lines.parquet")
    # Repeated rows end up in different files, and every file comes in a call of its own or in small batches.
    parts = rows.randomSplit([1.0, 3.0, 2.0], seed)
    order = random.Random(seed).sample(parts, 3)
    for place, part in enumerate([*order, order[0]]):
        part.coalesce(2).write.mode("append").parquet(f"{scratch}/files")
        if place != 1:
            take_in(spark, f"{scratch}/files", f"{scratch}/out", files_per_trigger=1 + place)
    assert_same(incremental.read_daily_sales(spark, f"{scratch}/out"), sales_sql.INCREMENTAL_REFRESH_SQL, data_dir)
    assert_same(incremental.read_clean_lines(spark, f"{scratch}/out"), sales_sql.CLEAN_SALES_SQL, data_dir)


def test_a_stopped_batch_is_repeated_without_a_trace(spark, scratch, monkeypatch):
    root = f"{scratch}/out"
    incremental.add_extract_rows(extract(spark, [{}, {}, {}]), root, "first")
    commit = incremental.Run.commit

    def stop(run):
        raise InterruptedError("stopped before its commit")

    more = extract(spark, [{}, {"sales": "2"}, {"order_date": "4/1/2021", "row_id": 2}, {"region": None}])
    monkeypatch.setattr(incremental.Run, "commit", stop)
    with pytest.raises(InterruptedError):
        incremental.add_extract_rows(more, root, "second")
    assert [tuple(r)[3:] for r in incremental.read_daily_sales(spark, root).collect()] == [(3, 3.0)]
    monkeypatch.setattr(incremental.Run, "commit", commit)
    for _ in range(2):
        incremental.add_extract_rows(more, root, "second")
        assert [tuple(r)[3:] for r in incremental.read_daily_sales(spark, root).collect()] == [(4, 5.0)]


def test_an_impossible_date_fails_the_job_and_adds_nothing(spark, scratch):
    extract(spark, [{}, {"ship_date": "31/02/2021", "region": None}]).write.parquet(f"{scratch}/files")
    with pytest.raises(Exception, match="31/02/2021"):
        take_in(spark, f"{scratch}/files", f"{scratch}/out")
    assert incremental.read_daily_sales(spark, f"{scratch}/out").count() == 0
    assert incremental.read_clean_lines(spark, f"{scratch}/out").count() == 0


def test_a_second_call_takes_in_only_new_files(spark, monkeypatch, scratch):
    extract(spark, [{}]).write.parquet(f"{scratch}/store_order_lines.parquet")
    assert [r.lines for r in sales.incremental_refresh(spark, scratch).collect()] == [1]
    extract(spark, [{}, {"category": "y"}]).write.mode("append").parquet(f"{scratch}/store_order_lines.parquet")
    assert rows_of(r[2:] for r in sales.incremental_refresh(spark, scratch).collect()) == rows_of([("x", 1, 1.0), ("y", 1, 1.0)])
