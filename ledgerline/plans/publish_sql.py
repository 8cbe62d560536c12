"""Expected-result SQL (DuckDB) of the jobs in :mod:`ledgerline.plans.publish` and of
the file readers in :mod:`ledgerline.sources.files`."""

from ledgerline.plans.common_sql import SUMMARY_COLS, SUMMARY_CTES, amount2, ts

# The published summary: every row of the daily summary.
PUBLISHED_SUMMARY_SQL = f"WITH {SUMMARY_CTES}\nSELECT {SUMMARY_COLS} FROM summary"

RUN_DAY_SQL = f"WITH {SUMMARY_CTES}\nSELECT {SUMMARY_COLS} FROM summary WHERE date = DATE '2025-03-15'"

BACKFILL_DATE_RANGE_SQL = (
    f"WITH {SUMMARY_CTES}\nSELECT {SUMMARY_COLS} FROM summary "
    "WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"
)

SUMMARY_HEADER = "date;city;channel;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur"


def _field(c: str) -> str:
    return (
        f"(CASE WHEN {c} LIKE '%;%' OR {c} LIKE '%\"%' OR {c} LIKE '%' || chr(10) || '%' OR {c} LIKE '%' || chr(13) || '%' "
        f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END)"
    )


DAILY_SUMMARY_CSV_EXPORT_SQL = f"""
WITH {SUMMARY_CTES}
SELECT 'daily_summary_' || strftime(date, '%Y%m%d') || '.csv' AS file_name, 1 AS line_no, '{SUMMARY_HEADER}' AS line
FROM (SELECT DISTINCT date FROM summary)
UNION ALL
SELECT 'daily_summary_' || strftime(date, '%Y%m%d') || '.csv',
       CAST(row_number() OVER (PARTITION BY date ORDER BY city, channel) + 1 AS INTEGER),
       strftime(date, '%Y-%m-%d') || ';' || {_field('city')} || ';' || {_field('channel')} || ';'
       || orders_count || ';' || unique_customers || ';' || items_sold || ';'
       || CAST(gross_revenue_eur AS VARCHAR) || ';' || CAST(refunds_eur AS VARCHAR) || ';'
       || CAST(net_revenue_eur AS VARCHAR)
FROM summary
"""

SCAN_ORDER_FILES_SQL = """
SELECT order_id, customer_id, channel, created_at, payment_status, items, source_file, source_pos
FROM order_records
"""

SCAN_CUSTOMER_FILE_SQL = "SELECT customer_id, first_name, last_name, email, city, is_active FROM shoppers"

SCAN_REFUND_FILE_SQL = f"""
SELECT refund_id, order_id, {amount2('amount')} AS amount, reason, {ts('created_at')} AS created_at,
       coalesce(created_at <> '' AND {ts('created_at')} IS NULL, false) AS bad_created_at
FROM refund_lines
"""

PUBLISH_SALES_TABLES_SQL = f"""
WITH {SUMMARY_CTES}
SELECT 'orders_clean' AS table_name, CAST(created_at AS DATE) AS date, count(*) AS rows,
       CAST(sum(total_amount) AS DECIMAL(38,6)) AS amount
FROM orders_clean GROUP BY ALL
UNION ALL SELECT 'refunds', CAST(created_at AS DATE), count(*), CAST(sum(amount) AS DECIMAL(38,6))
FROM staged_refunds GROUP BY ALL
UNION ALL SELECT 'daily_city_sales', date, count(*), CAST(sum(net_revenue_eur) AS DECIMAL(38,6))
FROM summary GROUP BY ALL
"""

# Every day seen the next day: only records that had landed by then decide.
FIRST_PUBLISHED_SUMMARY_SQL = f"""
WITH {SUMMARY_CTES},
days AS (
  SELECT CAST(created_at AS DATE) AS day FROM orders_clean UNION SELECT CAST({ts('created_at')} AS DATE) FROM records
),
seen AS (
  SELECT d.day, r.* FROM days d JOIN records r ON r.valid AND CAST(r.file_modified_at AS DATE) <= d.day + 1
  QUALIFY row_number() OVER (PARTITION BY d.day, r.order_id ORDER BY r.source_file, r.source_pos) = 1
),
seen_clean AS (
  SELECT s.day, s.order_id, l.city, s.channel, CAST({ts('s.created_at')} AS DATE) AS date, s.total_amount
  FROM seen s JOIN lookup l ON s.customer_id = l.customer_id
),
first_sales AS (
  SELECT date, city, channel, count(*) AS orders, sum(total_amount) AS gross FROM seen_clean WHERE date = day GROUP BY ALL
),
first_refunds AS (
  SELECT c.day AS date, c.city, c.channel, sum(r.amount) AS refunds
  FROM staged_refunds r JOIN seen_clean c ON r.order_id = c.order_id AND CAST(r.created_at AS DATE) = c.day GROUP BY ALL
),
first AS (
  SELECT s.date, s.city, s.channel, s.orders, round(s.gross + coalesce(r.refunds, 0), 2) AS net
  FROM first_sales s LEFT JOIN first_refunds r ON s.date = r.date AND s.city = r.city AND s.channel = r.channel
  WHERE s.city IS NOT NULL AND s.channel IS NOT NULL
)
SELECT date, city, channel, CAST(coalesce(f.orders, 0) AS BIGINT) AS first_orders,
       coalesce(s.orders_count, 0) AS final_orders,
       CAST(coalesce(f.net, 0) AS DECIMAL(18,2)) AS first_net_eur,
       CAST(coalesce(s.net_revenue_eur, 0) AS DECIMAL(18,2)) AS final_net_eur
FROM first f FULL JOIN summary s USING (date, city, channel)
"""
