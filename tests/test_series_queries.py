"""Each query over the BI daily series equals its reference SQL."""

import pytest

from conftest import data_root
from oracle import assert_same
from tillroll.plans import series, series_sql

CASES = {
    "read_typed_series": series_sql.READ_TYPED_SERIES_SQL,
    "write_exports_csv": series_sql.WRITE_EXPORTS_CSV_SQL,
    "split_series": series_sql.SPLIT_SERIES_SQL,
    "date_range_filter": series_sql.DATE_RANGE_FILTER_SQL,
    "trend_series": series_sql.TREND_SERIES_SQL,
    "daily_order_volume": series_sql.DAILY_ORDER_VOLUME_SQL,
    "monthly_revenue": series_sql.MONTHLY_REVENUE_SQL,
    "dashboard_kpis": series_sql.DASHBOARD_KPIS_SQL,
    "sort_by_date": series_sql.SORT_BY_DATE_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, tables):
    data_dir = f"{data_root()}/{tables}"
    assert_same(getattr(series, name)(spark, data_dir), CASES[name], data_dir)
