"""Reference SQL, in DuckDB's dialect, for the queries over the sales extract.

Each constant states what one query of ``tillroll.plans.sales`` returns, over
the tables registered as views under their own names. They are independent
restatements of the rules used to test the Spark code; ``CLEAN_SALES_CTE`` is
the shared statement of the cleaning rules.
"""

from __future__ import annotations

from tillroll.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_TEXT = ("order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
         "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
         "product_name", "sales")
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _r2(x: str) -> str:
    return f"(round_even(({x})::DOUBLE * 100, 0) / 100)"


_TRIMMED = "regexp_replace(sales, '^\\s+|\\s+$', '', 'g')"
_COERCE = f"CASE WHEN regexp_full_match({_TRIMMED}, '{_NUMBER}') THEN {_r2(_TRIMMED + '::DOUBLE')} END"


def _day_first(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN strptime({c}, '%d/%m/%Y')::DATE ELSE error('bad date') END")


RAW_CTE = "raw AS (SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _TEXT) + " FROM store_order_lines)"

_PARSED_COLS = ", ".join(
    _day_first(c) + f" AS {c}" if c in ("order_date", "ship_date") else c for c in ("row_id",) + _TEXT)

CLEAN_SALES_CTE = f"""
{RAW_CTE},
parsed AS (SELECT {_PARSED_COLS} FROM raw),
copies AS (SELECT *, count(*) AS copies FROM parsed GROUP BY ALL),
kept AS (SELECT * FROM copies
         WHERE order_date IS NOT NULL AND sales IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL),
coerced AS (SELECT * REPLACE ({_COERCE} AS sales) FROM kept),
clean AS (
  SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, city, state,
         postal_code, region, product_id, category, sub_category, product_name, sales,
         year(order_date)::INT AS year, month(order_date)::INT AS month_num, strftime(order_date, '%b') AS month_name,
         quarter(order_date)::INT AS quarter, 'Q' || quarter(order_date) AS quarter_label,
         weekofyear(order_date)::INT AS week_num, strftime(order_date, '%A') AS day_name,
         isodow(order_date) >= 6 AS is_weekend, datediff('day', order_date, ship_date)::INT AS shipping_days,
         CASE WHEN sales < 50 THEN 'Small' WHEN sales < 300 THEN 'Medium' ELSE 'Large' END AS sale_size,
         strftime(order_date, '%b %Y') AS month_year
  FROM coerced),
bounds AS (SELECT max(order_date) AS anchor,
                  (max(order_date) - INTERVAL 6 MONTH)::DATE AS cutoff FROM clean),
win AS (SELECT clean.* FROM clean, bounds WHERE order_date >= cutoff),
daily AS (SELECT order_date AS date, {_r2("coalesce(sum(sales::DECIMAL(38,2)), 0)")} AS actual_revenue,
                 count(order_id)::BIGINT AS order_count FROM win GROUP BY order_date),
rolled AS (SELECT *, {_r2("sum(actual_revenue::DECIMAL(38,2)) OVER w / count(actual_revenue) OVER w")} AS rolling_7d_avg
           FROM daily WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
base AS (SELECT sum(actual_revenue::DECIMAL(38,2))::DOUBLE / count(*) AS base FROM daily HAVING count(*) > 0),
forecast AS (SELECT (anchor + i::INT)::DATE AS date, i AS day_number, base,
                    {_r2("base * (1 + 0.00033::DOUBLE * i)")} AS forecast_revenue, 'Forecast' AS data_type
             FROM base, bounds, range(1, 61) t(i) WHERE anchor IS NOT NULL)
"""


def _with(body: str) -> str:
    return f"WITH {CLEAN_SALES_CTE} {body}"


CLEAN_SALES_SQL = _with("SELECT * FROM clean")
READ_RAW_EXTRACT_SQL = f"WITH {RAW_CTE} SELECT * FROM raw"
PARSE_DATES_DAYFIRST_SQL = _with("SELECT row_id, order_date, ship_date FROM parsed")
DROP_DUPLICATE_ROWS_SQL = _with("SELECT * EXCLUDE (copies) FROM copies")
DROP_MISSING_REQUIRED_SQL = _with("SELECT * EXCLUDE (copies) FROM kept")
COERCE_AMOUNT_SQL = _with(f"SELECT row_id, sales AS sales_text, {_COERCE} AS sales FROM kept")
CLEANING_AUDIT_SQL = _with("""SELECT coalesce(sum(copies), 0)::BIGINT AS rows_in,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_dropped,
    count(*) FILTER (WHERE order_date IS NULL OR sales IS NULL OR region IS NULL OR category IS NULL)::BIGINT
        AS missing_dropped,
    count(*) FILTER (WHERE NOT (order_date IS NULL OR sales IS NULL OR region IS NULL OR category IS NULL))::BIGINT
        AS rows_out
  FROM copies""")
QUARANTINE_INVALID_LINES_SQL = _with(f"""
  SELECT row_id, 'duplicate' AS reason FROM copies, range(1, copies) t(i) WHERE copies > 1
  UNION ALL SELECT row_id, 'missing_required' FROM copies
    WHERE order_date IS NULL OR sales IS NULL OR region IS NULL OR category IS NULL
  UNION ALL SELECT row_id, 'bad_amount' FROM kept
    WHERE NOT regexp_full_match({_TRIMMED}, '{_NUMBER}')""")
PROFILE_SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 17::INT AS columns FROM store_order_lines"
PROFILE_NULL_COUNTS_SQL = " UNION ALL ".join(
    ["""SELECT 'row_id' AS "column", count(*) FILTER (WHERE row_id IS NULL)::BIGINT AS missing
        FROM store_order_lines"""]
    + [f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKENS}))::BIGINT FROM store_order_lines"
       for c in _TEXT])
PROFILE_DESCRIBE_SQL = _with(f"""SELECT count(sales)::BIGINT AS count,
    {_r2("sum(sales::DECIMAL(38,2))::DOUBLE / count(sales)")} AS mean, {_r2("stddev_samp(sales)")} AS std,
    {_r2("min(sales)")} AS min, {_r2("quantile_cont(sales, 0.25)")} AS p25,
    {_r2("quantile_cont(sales, 0.5)")} AS p50, {_r2("quantile_cont(sales, 0.75)")} AS p75,
    {_r2("max(sales)")} AS max FROM clean""")
PROFILE_DISTINCT_VALUES_SQL = _with("""SELECT "column", value,
    row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "C")::INT AS position FROM (
  SELECT DISTINCT 'region' AS "column", region AS value FROM clean WHERE region IS NOT NULL
  UNION SELECT DISTINCT 'category', category FROM clean WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'segment', segment FROM clean WHERE segment IS NOT NULL
  UNION SELECT DISTINCT 'ship_mode', ship_mode FROM clean WHERE ship_mode IS NOT NULL)""")
PROFILE_DATE_RANGE_SQL = _with("""SELECT min(order_date) AS earliest, max(order_date) AS latest,
    datediff('day', min(order_date), max(order_date))::INT AS span_days FROM clean""")
PROFILE_FIRST_SEEN_VALUES_SQL = f"""WITH {RAW_CTE}
  SELECT 'region' AS "column", region AS value, min(row_id) AS first_row_id FROM raw WHERE region IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'category', category, min(row_id) FROM raw WHERE category IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'segment', segment, min(row_id) FROM raw WHERE segment IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'ship_mode', ship_mode, min(row_id) FROM raw WHERE ship_mode IS NOT NULL GROUP BY 2"""
CALENDAR_PARTS_SQL = _with("SELECT DISTINCT order_date, year, month_num, quarter FROM clean")
CALENDAR_LABELS_SQL = _with(
    "SELECT DISTINCT order_date, month_name, quarter_label, day_name, month_year FROM clean")
ISO_WEEK_SQL = _with("SELECT DISTINCT order_date, week_num FROM clean")
WEEKEND_FLAG_SQL = _with("SELECT DISTINCT order_date, is_weekend FROM clean")
MONTH_BUCKET_SQL = _with("""SELECT DISTINCT order_date, date_trunc('month', order_date)::DATE AS month_start,
    strftime(order_date, '%Y-%m') AS month_key FROM clean""")
SHIPPING_DAYS_SQL = _with("SELECT row_id, order_date, ship_date, shipping_days FROM clean")
SALE_SIZE_SQL = _with("SELECT row_id, sales, sale_size FROM clean")
TRAILING_MONTHS_SQL = _with("SELECT * FROM win")
DAILY_TOTALS_SQL = _with("SELECT * FROM daily")
ROLLING_AVERAGE_SQL = _with("SELECT date, actual_revenue, rolling_7d_avg FROM rolled")
DAILY_AVERAGES_SQL = _with("""SELECT sum(actual_revenue::DECIMAL(38,2))::DOUBLE / count(*) AS avg_daily_revenue,
    avg(order_count)::DOUBLE AS avg_daily_orders FROM daily""")
HISTORY_WINDOW_SQL = _with("""SELECT date, actual_revenue, order_count, rolling_7d_avg, 'Historical' AS data_type,
    NULL::DOUBLE AS forecast_revenue FROM rolled""")
FUTURE_DATES_SQL = _with("""SELECT i::INT AS day_number, (anchor + i::INT)::DATE AS date
    FROM bounds, range(1, 61) t(i) WHERE anchor IS NOT NULL""")
GROWTH_FORECAST_SQL = _with("SELECT date, forecast_revenue, data_type FROM forecast")
FORECAST_SUMMARY_SQL = _with("""SELECT max(base) AS base_revenue,
    max(forecast_revenue) FILTER (WHERE day_number = 1) AS first_day_forecast,
    max(forecast_revenue) FILTER (WHERE day_number = 60) AS last_day_forecast,
    sum(forecast_revenue::DECIMAL(38,2))::DOUBLE AS forecast_total FROM forecast""")
COMBINE_HISTORY_FORECAST_SQL = _with("""
  SELECT date, actual_revenue, rolling_7d_avg, order_count, 'Historical' AS data_type, NULL::DOUBLE AS forecast_revenue
  FROM rolled
  UNION ALL SELECT date, NULL, NULL, NULL, data_type, forecast_revenue FROM forecast""")
FORECAST_EXPORTS_SQL = COMBINE_HISTORY_FORECAST_SQL
DAILY_REFRESH_SQL = COMBINE_HISTORY_FORECAST_SQL
SALES_SUMMARY_SQL = _with("""SELECT count(*)::BIGINT AS lines,
    coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS total_sales,
    sum(sales::DECIMAL(38,2))::DOUBLE / count(sales) AS avg_sale FROM clean""")
MONTHLY_CATEGORY_SALES_SQL = _with(f"""SELECT month_year, category,
    {_r2("coalesce(sum(sales::DECIMAL(38,2)), 0)")} AS monthly_sales FROM win GROUP BY ALL""")
_REGION = f"""SELECT region, {_r2("coalesce(sum(sales::DECIMAL(38,2)), 0)")} AS total_sales,
    count(sales)::BIGINT AS order_count,
    {_r2("coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE / nullif(count(sales), 0)")} AS avg_order_value
    FROM win GROUP BY region"""
REGION_SUMMARY_SQL = _with(_REGION)
_CATEGORY = "SELECT category, coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS total_sales FROM clean GROUP BY category"
CATEGORY_TOTALS_SQL = _with(_CATEGORY)
MONTHLY_ORDER_VOLUME_SQL = _with("""SELECT date_trunc('month', order_date)::DATE AS month_start,
    count(*)::BIGINT AS order_count FROM clean GROUP BY 1""")
CATEGORY_TOTALS_SORTED_SQL = _with(f"""SELECT *, row_number() OVER (ORDER BY total_sales, category COLLATE "C")::INT
    AS position FROM ({_CATEGORY})""")
REGION_TOTALS_SORTED_SQL = _with(f"""SELECT *, row_number() OVER (ORDER BY total_sales DESC, region COLLATE "C")::INT
    AS position FROM ({_REGION})""")
QUARTERLY_REVENUE_SQL = _with("""SELECT year, quarter_label, count(*)::BIGINT AS lines,
    coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue FROM clean GROUP BY ALL""")
WEEKDAY_REVENUE_SQL = _with("""SELECT day_name, is_weekend, count(*)::BIGINT AS lines,
    coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue FROM clean GROUP BY ALL""")
SALE_SIZE_MIX_SQL = _with("""SELECT segment, sale_size, count(*)::BIGINT AS lines,
    coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue FROM clean GROUP BY ALL""")
SHIPPING_DAYS_BY_MODE_SQL = _with("""SELECT ship_mode, count(*)::BIGINT AS lines,
    count(shipping_days)::BIGINT AS dated_lines, avg(shipping_days)::DOUBLE AS avg_shipping_days,
    count(*) FILTER (WHERE shipping_days < 0)::BIGINT AS shipped_before_order FROM clean GROUP BY ship_mode""")
_BY = "region, category"
FORECAST_BY_REGION_CATEGORY_SQL = _with(f"""
, pd AS (SELECT {_BY}, order_date AS date, {_r2("coalesce(sum(sales::DECIMAL(38,2)), 0)")} AS actual_revenue,
                count(order_id)::BIGINT AS order_count FROM win GROUP BY ALL),
  pr AS (SELECT *, {_r2("sum(actual_revenue::DECIMAL(38,2)) OVER w / count(actual_revenue) OVER w")} AS rolling_7d_avg
         FROM pd WINDOW w AS (PARTITION BY {_BY} ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
  pb AS (SELECT {_BY}, sum(actual_revenue::DECIMAL(38,2))::DOUBLE / count(*) AS base FROM pd GROUP BY ALL)
SELECT {_BY}, date, actual_revenue, rolling_7d_avg, order_count, 'Historical' AS data_type,
       NULL::DOUBLE AS forecast_revenue FROM pr
UNION ALL
SELECT {_BY}, (anchor + i::INT)::DATE, NULL, NULL, NULL, 'Forecast', {_r2("base * (1 + 0.00033::DOUBLE * i)")}
FROM pb, bounds, range(1, 61) t(i)""")
ROLLING_AVERAGE_BY_REGION_SQL = _with(f"""
, rd AS (SELECT region, order_date AS date, {_r2("coalesce(sum(sales::DECIMAL(38,2)), 0)")} AS actual_revenue,
                count(order_id)::BIGINT AS order_count FROM win GROUP BY ALL)
SELECT region, date, actual_revenue, order_count,
       {_r2("sum(actual_revenue::DECIMAL(38,2)) OVER w / count(actual_revenue) OVER w")} AS rolling_7d_avg
FROM rd WINDOW w AS (PARTITION BY region ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""")
FITTED_TREND_FORECAST_SQL = _with(f"""
, fit AS (SELECT regr_slope(actual_revenue, datediff('day', f, date)) AS b,
                 regr_intercept(actual_revenue, datediff('day', f, date)) AS a, f, count(*) AS n
          FROM daily, (SELECT min(date) AS f FROM daily) GROUP BY f)
SELECT (anchor + i::INT)::DATE AS date,
       {_r2("a + b * datediff('day', f, (anchor + i::INT)::DATE)")} AS trend_revenue
FROM fit, bounds, range(1, 61) t(i) WHERE n >= 2""")

NORMALIZE_COLUMN_NAMES_SQL = """SELECT ordinal_position::INT AS position, column_name AS raw_name,
    replace(replace(lower(trim(column_name)), ' ', '_'), '-', '_') AS name
  FROM information_schema.columns WHERE table_name = 'store_order_lines'"""
VALIDATE_EXTRACT_HEADER_SQL = """WITH names AS (
    SELECT replace(replace(lower(trim(column_name)), ' ', '_'), '-', '_') AS name
    FROM information_schema.columns WHERE table_name = 'store_order_lines')
  SELECT need AS "column", (SELECT count(*) FROM names WHERE name = need) = 1 AS present
  FROM (VALUES ('order_id'), ('order_date'), ('ship_date'), ('ship_mode'), ('segment'), ('region'),
               ('category'), ('sales')) t(need)"""
_WHOLE = "[+-]?[0-9]+"
PROFILE_TYPES_SQL = f"WITH {RAW_CTE} " + " UNION ALL ".join(
    ["SELECT 1 AS position, 'row_id' AS \"column\", 'bigint' AS type"]
    + [f"""SELECT {i + 2}, '{c}', CASE
         WHEN count({c}) > 0 AND bool_and(regexp_full_match({c}, '{_WHOLE}') AND try_cast({c} AS BIGINT) IS NOT NULL)
                FILTER (WHERE {c} IS NOT NULL) THEN 'bigint'
         WHEN coalesce(bool_and(regexp_full_match({c}, '{_NUMBER}')), true) THEN 'double'
         ELSE 'string' END FROM raw""" for i, c in enumerate(_TEXT)])
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ("row_id",) + _TEXT)
PROFILE_PREVIEW_SQL = f"""WITH {RAW_CTE}
  SELECT row_number() OVER (ORDER BY {_ORDER})::INT AS row_number, *
  FROM (SELECT * FROM raw ORDER BY {_ORDER} LIMIT 5)"""
CUSTOMER_REVENUE_CONCENTRATION_SQL = _with("""
, pc AS (SELECT customer_id, coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue, count(*)::BIGINT AS lines
         FROM clean GROUP BY customer_id),
  tot AS (SELECT coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS total FROM clean)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, customer_id COLLATE "C" ASC NULLS FIRST)::INT AS rank,
         customer_id, revenue, lines, CASE WHEN total <> 0 THEN revenue / total END AS revenue_share
  FROM pc, tot) WHERE rank <= 10""")
REFUND_LINES_SQL = _with("""SELECT date_trunc('month', order_date)::DATE AS month_start, region,
    count(*)::BIGINT AS lines, coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS refund_total
    FROM clean WHERE sales < 0 GROUP BY ALL""")
WEEKLY_REGION_REVENUE_SQL = _with("""SELECT isoyear(order_date)::INT AS iso_year,
    weekofyear(order_date)::INT AS iso_week, region, count(*)::BIGINT AS lines,
    coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue FROM win GROUP BY ALL""")

CONFORM_LABELS_SQL = _with(r"""
  , texts AS (UNPIVOT (SELECT region, category, segment, ship_mode FROM clean) ON region, category, segment, ship_mode
              INTO NAME "column" VALUE text),
  counted AS (SELECT "column", text, regexp_replace(text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS spelling, count(*) AS lines
              FROM texts GROUP BY ALL),
  spelled AS (SELECT "column", lower(spelling) AS key, spelling, sum(lines) AS n FROM counted GROUP BY ALL),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY "column", key ORDER BY n DESC, spelling) AS place FROM spelled)
  SELECT counted."column", text, ranked.spelling AS label, lines
  FROM counted JOIN ranked ON counted."column" = ranked."column" AND lower(counted.spelling) = key AND place = 1""")
CUSTOMER_RETENTION_SQL = _with("""
  , firsts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM clean
               WHERE customer_id IS NOT NULL GROUP BY 1),
  sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY 1)
  SELECT cohort::DATE AS cohort_month, datediff('month', cohort, order_date)::INT AS months_since,
         any_value(size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
         count(DISTINCT customer_id) / any_value(size) AS retention,
         coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue
  FROM clean JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY 1, 2""")
YEAR_OVER_YEAR_SALES_SQL = _with("""
  , monthly AS (SELECT category, date_trunc('month', order_date)::DATE AS month,
                       coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue FROM clean GROUP BY 1, 2),
  earlier AS (SELECT category, (month + INTERVAL 1 YEAR)::DATE AS month, revenue FROM monthly)
  SELECT category, month AS month_start, coalesce(monthly.revenue, 0) AS revenue, earlier.revenue AS previous_revenue,
         CASE WHEN earlier.revenue <> 0 THEN coalesce(monthly.revenue, 0) / earlier.revenue END AS growth_ratio
  FROM monthly FULL JOIN earlier USING (category, month) WHERE month <= (SELECT max(order_date) FROM clean)""")
_SAME = ", ".join(c for c in _TEXT if c != "sales")
SUSPECTED_DOUBLE_ENTRIES_SQL = _with(f"""
  , marked AS (SELECT *, max(row_id) OVER (PARTITION BY {_SAME}) AS last_row_id FROM clean)
  SELECT order_id, order_date, customer_id, product_id, min(row_id) AS first_row_id, last_row_id, count(*) AS lines,
         coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue,
         coalesce(sum(sales::DECIMAL(38,2)) FILTER (WHERE row_id <> last_row_id), 0)::DOUBLE AS excess_revenue
  FROM marked GROUP BY {_SAME}, last_row_id HAVING min(row_id) < last_row_id""")

INCREMENTAL_REFRESH_SQL = _with("""SELECT order_date, region, category, count(*) AS lines,
    coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue FROM clean GROUP BY ALL""")
DASHBOARD_REFRESH_SQL = _with(f"""
  , regions AS ({_REGION}), categories AS ({_CATEGORY})
  SELECT 'Daily Revenue' AS series, date::VARCHAR AS label, actual_revenue AS value FROM rolled
  UNION ALL SELECT '7-Day Rolling Avg', date::VARCHAR, rolling_7d_avg FROM rolled
  UNION ALL SELECT 'Daily Order Volume', date::VARCHAR, order_count FROM rolled
  UNION ALL SELECT '60-Day Forecast', date::VARCHAR, forecast_revenue FROM forecast
  UNION ALL SELECT 'Forecast Boundary', max(date)::VARCHAR, NULL FROM rolled HAVING count(*) > 0
  UNION ALL SELECT 'Monthly Revenue', strftime(date, '%Y-%m'), sum(actual_revenue::DECIMAL(38,2))::DOUBLE FROM rolled GROUP BY 2
  UNION ALL SELECT 'Total Sales by Category', category, total_sales FROM categories
  UNION ALL SELECT 'Total Sales by Region', region, total_sales FROM regions
  UNION ALL SELECT 'Monthly Order Volume', strftime(order_date, '%Y-%m'), count(*) FROM clean GROUP BY 2
  UNION ALL SELECT 'Total Revenue', '', coalesce(sum(actual_revenue::DECIMAL(38,2)), 0)::DOUBLE FROM rolled
  UNION ALL SELECT 'Avg Daily Revenue', '', sum(actual_revenue::DECIMAL(38,2))::DOUBLE / count(*) FROM rolled
  UNION ALL SELECT 'Total Orders', '', coalesce(sum(order_count), 0) FROM rolled
  UNION ALL SELECT '60-Day Forecast Total', '', sum(forecast_revenue::DECIMAL(38,2))::DOUBLE FROM forecast""")

SALES_STAR_SCHEMA_SQL = _with("""
  , texts AS (
    SELECT 'customer' AS dimension, customer_id AS id, order_date, row_id,
           unnest(['customer_name', 'segment']) AS attribute, unnest([customer_name, segment]) AS text FROM clean
    UNION ALL SELECT 'product', product_id, order_date, row_id, unnest(['category', 'sub_category', 'product_name']),
           unnest([category, sub_category, product_name]) FROM clean),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY dimension, id, attribute
                                          ORDER BY text IS NULL, order_date DESC, row_id DESC, text) AS place FROM texts)
  SELECT dimension, id, attribute, max(text) FILTER (WHERE place = 1) AS value, count(DISTINCT text) AS variants
  FROM ranked WHERE id IS NOT NULL GROUP BY ALL""")
RECOVER_DROPPED_LINES_SQL = _with(f"""
  , regions AS (SELECT state, region, row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, region) AS place
                FROM clean GROUP BY state, region),
  categories AS (SELECT product_id, category, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) AS place
                 FROM clean GROUP BY product_id, category),
  filled AS (SELECT row_id, coalesce(copies.region, regions.region) AS region, coalesce(copies.category, categories.category) AS category,
                    {_COERCE} AS sales
             FROM copies LEFT JOIN regions ON copies.state = regions.state AND regions.place = 1
             LEFT JOIN categories ON copies.product_id = categories.product_id AND categories.place = 1
             WHERE order_date IS NOT NULL AND sales IS NOT NULL AND (copies.region IS NULL OR copies.category IS NULL))
  SELECT *, region IS NOT NULL AND category IS NOT NULL AS recovered FROM filled""")
PRODUCTS_BOUGHT_TOGETHER_SQL = _with("""
  , held AS (SELECT DISTINCT order_id, product_id FROM clean WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
  counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM held)
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
         any_value(a.n) AS orders_a, any_value(b.n) AS orders_b,
         count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
  FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2""")


def _score(figure: str) -> str:
    return f"((rank() OVER (ORDER BY {figure}) - 1) * 5 // count(*) OVER () + 1)::INT"


CUSTOMER_SCORES_SQL = _with(f"""
  , totals AS (SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders,
                      coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue
               FROM clean WHERE customer_id IS NOT NULL GROUP BY 1)
  SELECT *, {_score("last_order_date")} AS recency_score, {_score("orders")} AS frequency_score, {_score("revenue")} AS revenue_score
  FROM totals""")
