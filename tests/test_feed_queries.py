"""Each query over the line feed equals its reference SQL."""

import pytest

from conftest import data_root
from oracle import assert_same
from tillroll.plans import feed, feed_sql

CASES = {
    "revenue_restatements": feed_sql.REVENUE_RESTATEMENTS_SQL,
    "stream_ingest_lines": feed_sql.STREAM_INGEST_LINES_SQL,
    "feed_quarantine": feed_sql.FEED_QUARANTINE_SQL,
    "upsert_lines_from_feed": feed_sql.UPSERT_LINES_FROM_FEED_SQL,
    "stream_daily_revenue": feed_sql.STREAM_DAILY_REVENUE_SQL,
    "stream_late_lines": feed_sql.STREAM_LATE_LINES_SQL,
    "stream_arrival_windows": feed_sql.STREAM_ARRIVAL_WINDOWS_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, tables):
    data_dir = f"{data_root()}/{tables}"
    assert_same(getattr(feed, name)(spark, data_dir), CASES[name], data_dir)
