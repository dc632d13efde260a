"""Each query over the sales extract equals its reference SQL, on every table set."""

import pytest

from conftest import data_root
from oracle import assert_same
from tillroll.plans import sales, sales_sql

CASES = {
    "sales_star_schema": sales_sql.SALES_STAR_SCHEMA_SQL,
    "recover_dropped_lines": sales_sql.RECOVER_DROPPED_LINES_SQL,
    "products_bought_together": sales_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_scores": sales_sql.CUSTOMER_SCORES_SQL,
    "dashboard_refresh": sales_sql.DASHBOARD_REFRESH_SQL,
    "incremental_refresh": sales_sql.INCREMENTAL_REFRESH_SQL,
    "conform_labels": sales_sql.CONFORM_LABELS_SQL,
    "customer_retention": sales_sql.CUSTOMER_RETENTION_SQL,
    "year_over_year_sales": sales_sql.YEAR_OVER_YEAR_SALES_SQL,
    "suspected_double_entries": sales_sql.SUSPECTED_DOUBLE_ENTRIES_SQL,
    "customer_revenue_concentration": sales_sql.CUSTOMER_REVENUE_CONCENTRATION_SQL,
    "refund_lines": sales_sql.REFUND_LINES_SQL,
    "weekly_region_revenue": sales_sql.WEEKLY_REGION_REVENUE_SQL,
    "normalize_column_names": sales_sql.NORMALIZE_COLUMN_NAMES_SQL,
    "validate_extract_header": sales_sql.VALIDATE_EXTRACT_HEADER_SQL,
    "profile_types": sales_sql.PROFILE_TYPES_SQL,
    "profile_preview": sales_sql.PROFILE_PREVIEW_SQL,
    "read_raw_extract": sales_sql.READ_RAW_EXTRACT_SQL,
    "parse_dates_dayfirst": sales_sql.PARSE_DATES_DAYFIRST_SQL,
    "drop_duplicate_rows": sales_sql.DROP_DUPLICATE_ROWS_SQL,
    "drop_missing_required": sales_sql.DROP_MISSING_REQUIRED_SQL,
    "coerce_amount": sales_sql.COERCE_AMOUNT_SQL,
    "cleaning_audit": sales_sql.CLEANING_AUDIT_SQL,
    "quarantine_invalid_lines": sales_sql.QUARANTINE_INVALID_LINES_SQL,
    "clean_sales": sales_sql.CLEAN_SALES_SQL,
    "profile_shape": sales_sql.PROFILE_SHAPE_SQL,
    "profile_null_counts": sales_sql.PROFILE_NULL_COUNTS_SQL,
    "profile_describe": sales_sql.PROFILE_DESCRIBE_SQL,
    "profile_distinct_values": sales_sql.PROFILE_DISTINCT_VALUES_SQL,
    "profile_date_range": sales_sql.PROFILE_DATE_RANGE_SQL,
    "profile_first_seen_values": sales_sql.PROFILE_FIRST_SEEN_VALUES_SQL,
    "calendar_parts": sales_sql.CALENDAR_PARTS_SQL,
    "calendar_labels": sales_sql.CALENDAR_LABELS_SQL,
    "iso_week": sales_sql.ISO_WEEK_SQL,
    "weekend_flag": sales_sql.WEEKEND_FLAG_SQL,
    "month_bucket": sales_sql.MONTH_BUCKET_SQL,
    "shipping_days": sales_sql.SHIPPING_DAYS_SQL,
    "sale_size": sales_sql.SALE_SIZE_SQL,
    "trailing_months": sales_sql.TRAILING_MONTHS_SQL,
    "daily_totals": sales_sql.DAILY_TOTALS_SQL,
    "rolling_average": sales_sql.ROLLING_AVERAGE_SQL,
    "daily_averages": sales_sql.DAILY_AVERAGES_SQL,
    "history_window": sales_sql.HISTORY_WINDOW_SQL,
    "future_dates": sales_sql.FUTURE_DATES_SQL,
    "growth_forecast": sales_sql.GROWTH_FORECAST_SQL,
    "forecast_summary": sales_sql.FORECAST_SUMMARY_SQL,
    "combine_history_forecast": sales_sql.COMBINE_HISTORY_FORECAST_SQL,
    "forecast_exports": sales_sql.FORECAST_EXPORTS_SQL,
    "daily_refresh": sales_sql.DAILY_REFRESH_SQL,
    "sales_summary": sales_sql.SALES_SUMMARY_SQL,
    "monthly_category_sales": sales_sql.MONTHLY_CATEGORY_SALES_SQL,
    "region_summary": sales_sql.REGION_SUMMARY_SQL,
    "category_totals": sales_sql.CATEGORY_TOTALS_SQL,
    "monthly_order_volume": sales_sql.MONTHLY_ORDER_VOLUME_SQL,
    "category_totals_sorted": sales_sql.CATEGORY_TOTALS_SORTED_SQL,
    "region_totals_sorted": sales_sql.REGION_TOTALS_SORTED_SQL,
    "quarterly_revenue": sales_sql.QUARTERLY_REVENUE_SQL,
    "weekday_revenue": sales_sql.WEEKDAY_REVENUE_SQL,
    "sale_size_mix": sales_sql.SALE_SIZE_MIX_SQL,
    "shipping_days_by_mode": sales_sql.SHIPPING_DAYS_BY_MODE_SQL,
    "forecast_by_region_category": sales_sql.FORECAST_BY_REGION_CATEGORY_SQL,
    "rolling_average_by_region": sales_sql.ROLLING_AVERAGE_BY_REGION_SQL,
    "fitted_trend_forecast": sales_sql.FITTED_TREND_FORECAST_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, tables):
    data_dir = f"{data_root()}/{tables}"
    assert_same(getattr(sales, name)(spark, data_dir), CASES[name], data_dir)
