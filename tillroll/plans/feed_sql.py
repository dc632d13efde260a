"""Reference SQL, in DuckDB's dialect, for the queries over the line feed.

DuckDB's ``json_type`` names the JSON type of each payload field, which
restates the validity rules of ``tillroll.streaming.feed`` independently.
"""

from __future__ import annotations

from tillroll.plans.sales_sql import COMBINE_HISTORY_FORECAST_SQL

_INTS = "('BIGINT', 'UBIGINT')"
_NUMS = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_FIELDS = ("row_id", "op", "updated_at", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
           "segment", "region", "category", "product_id", "sales", "discount")
_OPTIONAL_TEXT = ("order_id", "ship_mode", "customer_id", "segment", "product_id")
_ISO_UTC = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-]00:?00)"


def _absent(f: str) -> str:
    return f"(k_{f} IS NULL OR k_{f} = 'NULL')"


def _str(f: str) -> str:
    return f"CASE WHEN k_{f} = 'VARCHAR' THEN json_extract_string(payload, '$.{f}') END"


def _date(f: str) -> str:
    s = _str(f)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({s}, '%Y-%m-%d')::DATE END"


_KINDS = ", ".join(f"json_type(payload, '$.{f}') AS k_{f}" for f in _FIELDS)
_NULL_KINDS = ", ".join(f"NULL::VARCHAR AS k_{f}" for f in _FIELDS)
_UPD = _str("updated_at")
_MISSING = " OR ".join(_absent(f) for f in ("row_id", "op", "updated_at")) + " OR (is_upsert AND (" + \
    " OR ".join(_absent(f) for f in ("order_date", "sales", "region", "category")) + "))"
_UPSERT_BAD = " OR ".join(
    ["v_order_date IS NULL", f"k_sales NOT IN {_NUMS}", "k_region <> 'VARCHAR'", "k_category <> 'VARCHAR'",
     f"(NOT {_absent('ship_date')} AND v_ship_date IS NULL)",
     f"(NOT {_absent('discount')} AND k_discount NOT IN {_NUMS})"]
    + [f"(NOT {_absent(f)} AND k_{f} <> 'VARCHAR')" for f in _OPTIONAL_TEXT])

CLASSIFIED_CTE = f"""
dedup AS (SELECT DISTINCT * FROM line_feed),
j AS (SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_obj
      FROM dedup),
objs AS (SELECT * FROM j WHERE is_obj),
k AS (SELECT *, {_KINDS} FROM objs UNION ALL SELECT *, {_NULL_KINDS} FROM j WHERE NOT is_obj),
v AS (SELECT *, {_str('op')} AS v_op,
             coalesce({_str('op')} = 'upsert', false) AS is_upsert,
             CASE WHEN regexp_full_match({_UPD}, '{_ISO_UTC}') THEN try_cast({_UPD} AS TIMESTAMPTZ)::TIMESTAMP END
               AS v_updated_at,
             {_date('order_date')} AS v_order_date, {_date('ship_date')} AS v_ship_date FROM k),
c AS (SELECT *, CASE WHEN NOT is_obj THEN 'not_json'
                     WHEN {_MISSING} THEN 'missing_field'
                     WHEN k_row_id NOT IN {_INTS} OR v_op IS NULL OR v_op NOT IN ('upsert', 'delete')
                          OR v_updated_at IS NULL OR (is_upsert AND ({_UPSERT_BAD})) THEN 'bad_value'
                END AS reason FROM v),
lines AS (SELECT msg_id, topic_partition, msg_offset, arrived_at::TIMESTAMP AS arrived_at,
                 try_cast(json_extract_string(payload, '$.row_id') AS BIGINT) AS row_id, v_op AS op,
                 CASE WHEN is_upsert THEN {_str('order_id')} END AS order_id,
                 CASE WHEN is_upsert THEN v_order_date END AS order_date,
                 CASE WHEN is_upsert THEN v_ship_date END AS ship_date,
                 CASE WHEN is_upsert THEN {_str('ship_mode')} END AS ship_mode,
                 CASE WHEN is_upsert THEN {_str('customer_id')} END AS customer_id,
                 CASE WHEN is_upsert THEN {_str('segment')} END AS segment,
                 CASE WHEN is_upsert THEN {_str('region')} END AS region,
                 CASE WHEN is_upsert THEN {_str('category')} END AS category,
                 CASE WHEN is_upsert THEN {_str('product_id')} END AS product_id,
                 CASE WHEN is_upsert THEN try_cast(json_extract_string(payload, '$.sales') AS DOUBLE) END AS sales,
                 CASE WHEN is_upsert THEN try_cast(json_extract_string(payload, '$.discount') AS DOUBLE) END
                   AS discount,
                 v_updated_at AS updated_at
          FROM c WHERE reason IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC, arrived_at DESC,
                                               msg_id DESC) AS rn FROM lines),
current_lines AS (SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, segment, region,
                         category, product_id, sales, discount, updated_at
                  FROM ranked WHERE rn = 1 AND op = 'upsert')
"""


def _with(body: str) -> str:
    return f"WITH {CLASSIFIED_CTE} {body}"


STREAM_INGEST_LINES_SQL = _with("SELECT * FROM lines")
FEED_QUARANTINE_SQL = _with("SELECT msg_id, arrived_at::TIMESTAMP AS arrived_at, payload, reason FROM c "
                            "WHERE reason IS NOT NULL")
UPSERT_LINES_FROM_FEED_SQL = _with("SELECT * FROM current_lines")
STREAM_DAILY_REVENUE_SQL = _with("""SELECT order_date, region, count(*)::BIGINT AS lines,
    coalesce(sum(sales::DECIMAL(38,2)), 0)::DOUBLE AS revenue FROM current_lines GROUP BY ALL""")
STREAM_LATE_LINES_SQL = _with("""SELECT order_date, count(*)::BIGINT AS messages,
    count(*) FILTER (WHERE arrived_at >= (order_date + 4)::TIMESTAMP)::BIGINT AS late_messages,
    coalesce(sum(sales::DECIMAL(38,2)) FILTER (WHERE arrived_at < (order_date + 4)::TIMESTAMP), 0)::DOUBLE
      AS on_time_revenue
    FROM lines WHERE op = 'upsert' GROUP BY order_date""")
STREAM_ARRIVAL_WINDOWS_SQL = f"""WITH {CLASSIFIED_CTE},
  per AS (SELECT date_trunc('hour', arrived_at::TIMESTAMP) AS window_start, count(*) AS deliveries
          FROM line_feed GROUP BY 1),
  msgs AS (SELECT date_trunc('hour', arrived_at::TIMESTAMP) AS window_start, count(*) AS messages,
                  count(*) FILTER (WHERE reason IS NULL) AS valid,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS invalid FROM c GROUP BY 1)
SELECT window_start, deliveries::BIGINT AS deliveries, messages::BIGINT AS messages, valid::BIGINT AS valid,
       invalid::BIGINT AS invalid FROM per JOIN msgs USING (window_start)"""

# The forecast of the clean extract, with the feed's lines in place of all that it has ever named.
FORECAST_WITH_FEED_SQL = COMBINE_HISTORY_FORECAST_SQL.replace("clean AS (", "extract_lines AS (", 1).replace(
    "bounds AS (", f"""{CLASSIFIED_CTE},
  clean AS (SELECT order_date, order_id, sales FROM extract_lines WHERE row_id NOT IN (SELECT row_id FROM lines)
            UNION ALL SELECT order_date, order_id, round_even(sales * 100, 0) / 100 FROM current_lines),
  bounds AS (""", 1)

# The whole state at the end of every day on which something arrived, compared with that of the day before.
REVENUE_RESTATEMENTS_SQL = _with("""
  , days AS (SELECT DISTINCT arrived_at::DATE AS as_of FROM lines),
  versions AS (SELECT as_of, op, order_date, round_even(sales * 100, 0) / 100 AS sales,
                      row_number() OVER (PARTITION BY as_of, row_id ORDER BY updated_at DESC, arrived_at DESC, msg_id DESC) AS place
               FROM days JOIN lines ON arrived_at::DATE <= as_of),
  totals AS (SELECT order_date, as_of, count(*) AS n, sum(sales::DECIMAL(38,2)) AS revenue
             FROM versions WHERE place = 1 AND op = 'upsert' GROUP BY ALL),
  every AS (SELECT order_date, as_of, coalesce(n, 0) AS n, coalesce(revenue, 0) AS revenue
            FROM (SELECT DISTINCT order_date FROM totals) CROSS JOIN days LEFT JOIN totals USING (order_date, as_of)),
  steps AS (SELECT *, lag(n, 1, 0) OVER w AS n_before, lag(revenue, 1, 0) OVER w AS revenue_before
            FROM every WINDOW w AS (PARTITION BY order_date ORDER BY as_of))
  SELECT order_date, as_of, n AS lines, revenue::DOUBLE AS revenue, (revenue - revenue_before)::DOUBLE AS revenue_change
  FROM steps WHERE n <> n_before OR revenue <> revenue_before""")
