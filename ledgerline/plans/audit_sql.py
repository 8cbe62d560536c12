"""Expected-result SQL (DuckDB) of the jobs in :mod:`ledgerline.plans.audit`."""

from ledgerline.plans.common_sql import ORDERS_CLEAN_CTES, RECORDS_CTES, SUMMARY_COLS, SUMMARY_CTES, ts

STAGE_COUNTS_SQL = f"""
WITH {ORDERS_CLEAN_CTES}
SELECT 'customers_raw' AS stage, count(*) AS rows FROM shoppers
UNION ALL SELECT 'customers_active', count(*) FROM shoppers WHERE is_active
UNION ALL SELECT 'customer_ids_active', count(*) FROM lookup
UNION ALL SELECT 'orders_raw', count(*) FROM order_records
UNION ALL SELECT 'orders_paid', count(*) FROM records WHERE paid
UNION ALL SELECT 'orders_with_valid_item', count(*) FROM records WHERE valid
UNION ALL SELECT 'orders_deduplicated', count(DISTINCT order_id) FROM records WHERE valid
UNION ALL SELECT 'duplicates_removed', count(*) - count(DISTINCT order_id) FROM records WHERE valid
UNION ALL SELECT 'orders_joined', count(*) FROM orders_clean
UNION ALL SELECT 'rejected_items', count(*) FROM lines WHERE payment_status = 'paid' AND (price IS NULL OR price <= 0)
UNION ALL SELECT 'refunds_raw', count(*) FROM refund_lines
"""

STAGE_COUNTS_BY_FILE_SQL = f"""
WITH {ORDERS_CLEAN_CTES},
won AS (
  SELECT w.source_file, count(*) AS winners, count(c.order_id) AS clean
  FROM winners w LEFT JOIN orders_clean c ON w.order_id = c.order_id
  GROUP BY w.source_file
),
per_file AS (
  SELECT source_file, count(*) AS records, count(*) FILTER (WHERE paid) AS paid,
         count(*) FILTER (WHERE valid) AS valid,
         count(*) FILTER (WHERE {ts('created_at')} IS NULL) AS unparsed_dates
  FROM records GROUP BY source_file
)
SELECT p.source_file, p.records, p.paid, p.valid, coalesce(w.winners, 0) AS winners,
       coalesce(w.clean, 0) AS clean, p.unparsed_dates
FROM per_file p LEFT JOIN won w ON p.source_file = w.source_file
"""

DUPLICATE_ORDER_REPORT_SQL = f"""
WITH {RECORDS_CTES}
SELECT order_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(*) FILTER (WHERE paid) AS paid_copies, count(*) FILTER (WHERE valid) AS valid_copies,
       count(DISTINCT {{'a': customer_id, 'b': channel, 'c': created_at, 'd': payment_status, 'e': items}}) = 1 AS identical,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM records GROUP BY order_id HAVING count(*) >= 2
"""

_FILE_DATE = "TRY_CAST(regexp_extract(source_file, 'orders_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"

LATE_ORDER_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT source_file, source_pos, order_id, CAST({ts('created_at')} AS DATE) AS date,
         {_FILE_DATE} AS file_date
  FROM order_records
) WHERE date < file_date
"""
LATE_ORDER_RECORDS_SQL = f"""
SELECT source_file, source_pos, order_id, date, file_date, CAST(date_diff('day', date, file_date) AS INTEGER) AS days_late
FROM ({LATE_ORDER_RECORDS_SQL})
"""

AFFECTED_DAYS_BY_FILE_SQL = f"""
SELECT source_file, CAST({ts('created_at')} AS DATE) AS date, count(*) AS records,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid_records,
       max(file_modified_at) AS file_modified_at
FROM order_records GROUP BY ALL
"""

SUMMARY_PREVIEW_SQL = f"""
WITH {SUMMARY_CTES}
SELECT CAST(row_number() OVER (ORDER BY date, city, channel) AS INTEGER) AS rank, {SUMMARY_COLS}
FROM summary ORDER BY date, city, channel LIMIT 20
"""

SUMMARY_DATES_SQL = f"""
WITH {SUMMARY_CTES}
SELECT date, strftime(date, '%Y%m%d') AS day_key, 'daily_summary_' || strftime(date, '%Y%m%d') || '.csv' AS file_name,
       count(*) AS rows
FROM summary GROUP BY date
"""
