"""Reference SQL, in DuckDB's dialect, for the queries over the BI daily series."""

from __future__ import annotations

_HIST = "data_type IS NOT DISTINCT FROM 'Historical'"
_RANGE = "date BETWEEN DATE '2024-03-01' AND DATE '2024-08-31'"
_FILTERED = f"SELECT * FROM bi_daily_series WHERE {_HIST} AND {_RANGE}"

READ_TYPED_SERIES_SQL = """SELECT scope, date, actual_revenue, rolling_7d_avg, order_count::BIGINT AS order_count,
    data_type, forecast_revenue FROM bi_daily_series"""
WRITE_EXPORTS_CSV_SQL = READ_TYPED_SERIES_SQL
SPLIT_SERIES_SQL = f"SELECT *, CASE WHEN {_HIST} THEN 'history' ELSE 'forecast' END AS part FROM bi_daily_series"
DATE_RANGE_FILTER_SQL = _FILTERED
TREND_SERIES_SQL = f"""
SELECT scope, date, 'Daily Revenue' AS series, actual_revenue AS value FROM ({_FILTERED})
  WHERE date IS NOT NULL AND actual_revenue IS NOT NULL
UNION ALL SELECT scope, date, '7-Day Rolling Avg', rolling_7d_avg FROM ({_FILTERED})
  WHERE date IS NOT NULL AND rolling_7d_avg IS NOT NULL
UNION ALL SELECT scope, date, '60-Day Forecast', forecast_revenue FROM bi_daily_series
  WHERE NOT ({_HIST}) AND date IS NOT NULL AND forecast_revenue IS NOT NULL"""
DAILY_ORDER_VOLUME_SQL = f"SELECT scope, date, order_count::BIGINT AS order_count FROM ({_FILTERED})"
MONTHLY_REVENUE_SQL = f"""SELECT scope, strftime(date, '%Y-%m') AS month,
    coalesce(sum(actual_revenue::DECIMAL(38,2)), 0)::DOUBLE AS revenue FROM ({_FILTERED}) GROUP BY ALL"""
DASHBOARD_KPIS_SQL = f"""
SELECT s.scope, coalesce(h.total_revenue, 0) AS total_revenue, h.avg_daily_revenue,
       coalesce(h.total_orders, 0)::BIGINT AS total_orders, f.forecast_total
FROM (SELECT DISTINCT scope FROM bi_daily_series) s
LEFT JOIN (SELECT scope, sum(actual_revenue) AS total_revenue, avg(actual_revenue) AS avg_daily_revenue,
                  sum(order_count) AS total_orders FROM ({_FILTERED}) GROUP BY scope) h USING (scope)
LEFT JOIN (SELECT scope, coalesce(sum(forecast_revenue), 0) AS forecast_total FROM bi_daily_series
           WHERE NOT ({_HIST}) GROUP BY scope) f USING (scope)"""
SORT_BY_DATE_SQL = """SELECT *, row_number() OVER (PARTITION BY scope ORDER BY date ASC NULLS LAST,
    actual_revenue ASC NULLS LAST, rolling_7d_avg ASC NULLS LAST, order_count ASC NULLS LAST,
    data_type COLLATE "C" ASC NULLS LAST, forecast_revenue ASC NULLS LAST)::INT AS row_number
FROM bi_daily_series"""
