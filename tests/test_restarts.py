"""Published versions and feed state after restarts."""

import datetime as dt

import pytest

from tillroll.plans import jobs
from tillroll.sources import publish
from tillroll.streaming.feed import LINE_SCHEMA
from tillroll.streaming.upsert import read_state, start_upsert_stream


def test_newest_commit_wins_when_the_clock_is_set_back(spark, scratch, monkeypatch):
    for stamp, rows in (("20300101", 1), ("20200101", 2)):
        monkeypatch.setattr(publish, "_stamp", lambda stamp=stamp: stamp)
        run = publish.Run(spark, scratch, f"run-{9 - rows}")
        run.write("t", spark.range(rows))
        run.commit()
    assert spark.read.parquet(publish.published_path(spark, scratch, "t")).count() == 2


def test_new_checkpoint_loses_no_changes(spark, scratch):
    for row_id in (1, 2):
        row = {"row_id": row_id, "msg_id": row_id, "op": "upsert", "updated_at": dt.datetime(2024, 1, row_id)}
        values = [tuple(row.get(name) for name in LINE_SCHEMA.names)]
        schema = type(LINE_SCHEMA)([type(f)(f.name, f.dataType, True) for f in LINE_SCHEMA.fields])
        spark.createDataFrame(values, schema).write.parquet(f"{scratch}/lines-{row_id}")
        lines = spark.readStream.schema(schema).parquet(f"{scratch}/lines-{row_id}")
        start_upsert_stream(lines, f"{scratch}/state", f"{scratch}/checkpoint-{row_id}").awaitTermination()
    assert {row.row_id for row in read_state(spark, f"{scratch}/state").collect()} == {1, 2}


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.read_clean_table(spark, f"{scratch}/lost/kind=clean").count()
