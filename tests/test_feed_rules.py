"""Feed validation, exactly-once ingest across restarts and the keyed merge."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tillroll.streaming.feed import FEED_SCHEMA, classify
from tillroll.streaming.ingest import FeedTables, ingest_feed, read_lines
from tillroll.streaming.upsert import current_lines, merge_changes

# A made-up upsert payload; the cases below vary it.
BASE = {"row_id": 7, "op": "upsert", "order_id": "OR-1", "order_date": "2024-07-02", "ship_date": "2024-07-04",
        "ship_mode": "Ground", "customer_id": "CU-1", "segment": "Retail", "region": " pacific",
        "category": "Apparel", "product_id": "P-1", "sales": 12.5, "updated_at": "2024-07-02T10:00:00.5Z"}


def _with(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


# Made-up payloads, each with the reason it must be rejected for (None: valid).
CASES = [
    (json.dumps(BASE), None),
    (_with(discount=0.1), None),
    (_with(ship_date=None, order_id=...), None),
    (json.dumps({"row_id": 7, "op": "delete", "updated_at": "2024-07-03T00:00:00Z"}), None),
    (None, "not_json"),
    ("", "not_json"),
    ("not json", "not_json"),
    ('{"row_id": 7, "op": "ups', "not_json"),
    ("[1, 2]", "not_json"),
    ('{"row_id": 7} xyz', "not_json"),
    ('{"row_id": 7}{"row_id": 7}', "not_json"),
    ('{"row_id": 7}}', "not_json"),
    ('{"row_id": 7}, 0] xyz', "not_json"),
    ("{}", "missing_field"),
    (_with(sales=...), "missing_field"),
    (_with(region=None), "missing_field"),
    (_with(updated_at=...), "missing_field"),
    (_with(sales="12.50"), "bad_value"),
    (_with(order_date="31/10/2024"), "bad_value"),
    (_with(order_date="2024-02-30"), "bad_value"),
    (_with(ship_date="2024-13-01"), "bad_value"),
    (_with(row_id=7.5), "bad_value"),
    (_with(row_id="7"), "bad_value"),
    (_with(op="merge"), "bad_value"),
    (_with(updated_at="yesterday"), "bad_value"),
    (_with(region=5), "bad_value"),
    (_with(discount="10%"), "bad_value"),
    (_with(segment=3), "bad_value"),
]


def test_reasons(spark):
    t = dt.datetime(2024, 7, 3)
    rows = [(i, 0, i, t, payload) for i, (payload, _) in enumerate(CASES)]
    got = {r.msg_id: r.reason for r in classify(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_valid_fields_are_parsed_as_sent(spark):
    t = dt.datetime(2024, 7, 3)
    row = classify(spark.createDataFrame([(1, 0, 1, t, json.dumps(BASE))], FEED_SCHEMA)).first()
    assert (row.row_id, row.region, row.sales, row.order_date) == (7, " pacific", 12.5, dt.date(2024, 7, 2))
    assert row.updated_at == dt.datetime(2024, 7, 2, 10, 0, 0, 500000)


def _feed_rows(n, start=0):
    out = []
    for i in range(start, start + n):
        body = _with(row_id=i % 5, updated_at=f"2024-07-02T10:00:{i % 60:02d}Z", sales=float(i))
        out.append((i, i % 3, i, dt.datetime(2024, 7, 3, 0, i % 60), body))
    return out


def test_ingest_survives_restart_without_loss_or_repeats(spark, scratch):
    feed = os.path.join(scratch, "feed")
    first = _feed_rows(40)
    second = _feed_rows(40, start=30)  # overlaps: messages 30..39 are delivered again
    spark.createDataFrame(first, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "a"))
    tables = FeedTables(os.path.join(scratch, "tables"))
    ingest_feed(spark, feed + "/*", tables)
    assert read_lines(spark, tables).count() == 40
    spark.createDataFrame(second, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "b"))
    ingest_feed(spark, feed + "/*", tables)
    ingest_feed(spark, feed + "/*", tables)
    lines = read_lines(spark, tables)
    assert lines.count() == 70 and lines.select("msg_id").distinct().count() == 70


def test_merge_keeps_the_newest_change(spark):
    cols = ("row_id", "op", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "segment", "region",
            "category", "product_id", "sales", "discount", "updated_at", "arrived_at", "msg_id")

    def change(row_id, op, sales, updated, arrived, msg):
        return (row_id, op, None, dt.date(2024, 7, 1), None, None, None, None, "East", "Apparel", None,
                sales, None, dt.datetime(2024, 7, 1, updated), dt.datetime(2024, 7, 2, arrived), msg)

    schema = ("row_id bigint, op string, order_id string, order_date date, ship_date date, ship_mode string, "
              "customer_id string, segment string, region string, category string, product_id string, "
              "sales double, discount double, updated_at timestamp, arrived_at timestamp, msg_id bigint")
    # The correction (updated at 9h) arrives before the line it corrects (updated at 8h).
    batch1 = spark.createDataFrame([change(1, "upsert", 20.0, 9, 1, 10), change(2, "upsert", 5.0, 8, 1, 11)], schema)
    batch2 = spark.createDataFrame([change(1, "upsert", 10.0, 8, 2, 12), change(2, "delete", None, 9, 2, 13)], schema)
    # An older upsert after the delete must not bring line 2 back.
    batch3 = spark.createDataFrame([change(2, "upsert", 6.0, 7, 3, 14)], schema)
    state = merge_changes(None, batch1)
    state = merge_changes(state, batch2)
    state = merge_changes(state, batch3)
    again = merge_changes(state, batch3)
    rows = {r.row_id: r.sales for r in current_lines(state).collect()}
    assert rows == {1: 20.0}
    assert sorted(current_lines(again).collect()) == sorted(current_lines(state).collect())
    assert state.select(*cols).count() == 2


def test_streamed_window_counts_equal_a_batch_count_after_restarts(spark, scratch):
    from tillroll.streaming import metrics
    from tillroll.streaming.feed import read_feed_stream
    from tillroll.streaming.ingest import stream_landed
    from tillroll.streaming.ingest import await_all

    feed = os.path.join(scratch, "feed")
    tables = FeedTables(os.path.join(scratch, "tables"))
    root = os.path.join(scratch, "windows")
    batches = [_feed_rows(40), _feed_rows(40, start=30) + [(999, 1, 999, dt.datetime(2024, 7, 3, 5), "not json")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
        ingest_feed(spark, feed + "/*", tables)
        await_all(metrics.start_window_counts(read_feed_stream(spark, feed + "/*"), stream_landed(spark, tables), root))
    got = sorted(tuple(r) for r in metrics.read_window_counts(spark, root).collect())
    whole = spark.read.schema(FEED_SCHEMA).parquet(feed + "/*")
    want = sorted(tuple(r) for r in metrics.arrival_windows(whole).select(
        "window_start", "deliveries", "messages", "valid", "invalid").collect())
    assert got == want and sum(r[1] for r in got) == 81


def test_upsert_stream_restarts_to_the_same_state(spark, scratch):
    from tillroll.streaming.ingest import await_all, stream_lines
    from tillroll.streaming.upsert import read_state, start_upsert_stream

    feed = os.path.join(scratch, "feed")
    tables = FeedTables(os.path.join(scratch, "tables"))
    first = _feed_rows(25)
    # Later corrections and a delete of line 3 arrive in a second file.
    later = [(100 + i, 0, 100 + i, dt.datetime(2024, 7, 4, 0, i),
              _with(row_id=i, updated_at="2024-07-03T00:00:00Z", sales=1000.0 + i)) for i in range(2)]
    later.append((200, 0, 200, dt.datetime(2024, 7, 4, 1), json.dumps(
        {"row_id": 3, "op": "delete", "updated_at": "2024-07-03T00:00:00Z"})))
    for i, rows in enumerate([first, later]):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"p{i}"))
        ingest_feed(spark, feed + "/*", tables)
        await_all([start_upsert_stream(stream_lines(spark, tables), tables.state, tables.checkpoint("state"))])
    streamed = sorted(current_lines(read_state(spark, tables.state)).collect())
    batch = sorted(current_lines(merge_changes(None, read_lines(spark, tables))).collect())
    assert streamed == batch
    assert {r.row_id: r.sales for r in streamed} == {0: 1000.0, 1: 1001.0, 2: 22.0, 4: 24.0}


def test_message_far_behind_in_a_later_file_is_kept(spark, scratch):
    feed = os.path.join(scratch, "feed")
    tables = FeedTables(os.path.join(scratch, "tables"))
    spark.createDataFrame(_feed_rows(10), FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "a"))
    ingest_feed(spark, feed + "/*", tables)
    # A distinct message delivered later whose arrival time is days behind the first file.
    old = [(500, 1, 500, dt.datetime(2024, 6, 1), _with(row_id=9))]
    spark.createDataFrame(old + _feed_rows(3), FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "b"))
    ingest_feed(spark, feed + "/*", tables)
    ids = sorted(r.msg_id for r in read_lines(spark, tables).collect())
    assert ids == list(range(10)) + [500]


def test_deltas_and_compaction_give_the_batch_merge(spark, scratch):
    from tillroll.streaming.upsert import STATE_COLUMNS, apply_changes, read_state
    from tillroll.sources.publish import latest_manifest

    t = dt.datetime(2024, 7, 3)
    lines = []
    for i in range(12):
        body = _with(row_id=i % 4, updated_at=f"2024-07-02T10:00:{i:02d}Z", sales=float(i))
        lines.append((i, 0, i, t, body))
    lines.append((50, 0, 50, t, json.dumps({"row_id": 2, "op": "delete", "updated_at": "2024-07-02T11:00:00Z"})))
    parsed = classify(spark.createDataFrame(lines, FEED_SCHEMA)).filter("reason IS NULL").collect()
    root = os.path.join(scratch, "state")
    for batch in range(4):
        part = [r for r in parsed if r.msg_id % 4 == batch]
        changes = spark.createDataFrame(part, classify(spark.createDataFrame([], FEED_SCHEMA)).schema)
        apply_changes(spark, changes.select(*STATE_COLUMNS), root, run_id=f"b{batch}", compact_every=2)
        kinds = sorted(k.split("-")[0] for k in latest_manifest(spark, root)["tables"])
        assert kinds in (["state"], ["delta"], ["delta", "state"])
    all_changes = spark.createDataFrame(parsed, classify(spark.createDataFrame([], FEED_SCHEMA)).schema)
    want = sorted(current_lines(merge_changes(None, all_changes.select(*STATE_COLUMNS))).collect())
    assert sorted(current_lines(read_state(spark, root)).collect()) == want
    assert {r.row_id for r in want} == {0, 1, 3}
