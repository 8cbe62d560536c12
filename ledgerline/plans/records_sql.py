"""Expected-result SQL (DuckDB) of the jobs in :mod:`ledgerline.plans.records`."""

from ledgerline.plans.common_sql import LINES_CTES, ORDERS_CLEAN_CTES, RECORDS_CTES, amount2, ts

ACTIVE_CUSTOMERS_SQL = "SELECT customer_id, city FROM shoppers WHERE is_active"

CUSTOMER_LOOKUP_SQL = "SELECT customer_id, min(city) AS city FROM shoppers WHERE is_active GROUP BY customer_id"

ENRICH_CITY_SQL = """
SELECT r.source_file, r.source_pos, r.order_id, r.customer_id, r.channel, s.city, s.is_active
FROM order_records r LEFT JOIN shoppers s ON r.customer_id = s.customer_id
"""

PAID_ORDERS_SQL = """
SELECT source_file, source_pos, order_id, customer_id, channel, created_at, payment_status,
       CAST(coalesce(len(items), 0) AS INTEGER) AS n_items
FROM order_records WHERE payment_status = 'paid'
"""

ORDER_LINES_SQL = f"""
WITH {LINES_CTES}
SELECT source_file, source_pos, line_no, order_id, sku, qty, price,
       CAST(qty * price AS DECIMAL(29,6)) AS line_amount
FROM lines
"""

VALID_ORDER_LINES_SQL = f"""
WITH {LINES_CTES}
SELECT source_file, source_pos, line_no, order_id, sku, qty, price,
       CAST(qty * price AS DECIMAL(29,6)) AS line_amount
FROM lines WHERE price > 0
"""

NONEMPTY_ORDERS_SQL = f"""
WITH {RECORDS_CTES}
SELECT source_file, source_pos, order_id, CAST(valid_items AS INTEGER) AS valid_items,
       CAST(rejected_items AS INTEGER) AS rejected_items
FROM records WHERE valid_items > 0
"""

REJECTED_ITEMS_SQL = f"""
WITH {LINES_CTES}
SELECT source_file, source_pos, line_no, order_id, sku, price,
       printf('order %s: item %s rejected (%s: %s)', order_id, coalesce(sku, '<no sku>'),
              CASE WHEN price IS NULL THEN 'missing price' ELSE 'price not above zero' END,
              coalesce(CAST(price AS VARCHAR), 'null')) AS message
FROM lines
WHERE payment_status = 'paid' AND (price IS NULL OR price <= 0)
"""

ORDER_TOTALS_SQL = f"""
WITH {RECORDS_CTES}
SELECT source_file, source_pos, order_id, CAST(valid_items AS INTEGER) AS valid_items,
       CAST(items_sold AS BIGINT) AS items_sold, CAST(total_amount AS DECIMAL(32,6)) AS total_amount
FROM records
"""

ORDER_TOTALS_MERGED_SQL = f"""
WITH {RECORDS_CTES}
SELECT order_id, customer_id, channel, created_at, count(*) AS records,
       CAST(sum(items_sold) AS BIGINT) AS items_sold,
       CAST(sum(total_amount) AS DECIMAL(32,6)) AS total_amount
FROM records WHERE valid
GROUP BY order_id, customer_id, channel, created_at
"""

DEDUP_FIRST_VALID_SQL = f"""
WITH {RECORDS_CTES},
first_valid AS (
  SELECT order_id, source_file, source_pos FROM records WHERE valid
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_pos) = 1
),
per_order AS (
  SELECT order_id, count(*) FILTER (WHERE valid) AS valid_records, count(*) AS copies
  FROM records GROUP BY order_id
)
SELECT f.order_id, f.source_file, f.source_pos, p.valid_records, p.copies
FROM first_valid f JOIN per_order p ON f.order_id = p.order_id
"""

DEDUP_FIRST_SEEN_SQL = f"""
WITH {RECORDS_CTES},
first_seen AS (
  SELECT order_id, source_file, source_pos, valid FROM records
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_pos) = 1
),
per_order AS (SELECT order_id, count(*) AS copies FROM records GROUP BY order_id)
SELECT f.order_id, f.source_file, f.source_pos, f.valid, p.copies
FROM first_seen f JOIN per_order p ON f.order_id = p.order_id
"""

PARSE_ORDER_TIMESTAMPS_SQL = f"""
SELECT source_file, source_pos, created_at, {ts('created_at')} AS created_ts,
       CAST({ts('created_at')} AS DATE) AS date, {ts('created_at')} IS NOT NULL AS parsed
FROM order_records
"""

STAGE_REFUNDS_SQL = f"""
SELECT refund_id, order_id, {amount2('amount')} AS amount, reason, {ts('created_at')} AS created_at
FROM refund_lines
"""

ATTRIBUTE_REFUNDS_SQL = f"""
WITH {ORDERS_CLEAN_CTES}
SELECT r.refund_id, r.order_id, r.amount, CAST(r.created_at AS DATE) AS date, o.city, o.channel
FROM staged_refunds r LEFT JOIN orders_clean o ON r.order_id = o.order_id
"""

DAILY_REFUNDS_SQL = f"""
WITH {ORDERS_CLEAN_CTES}
SELECT CAST(r.created_at AS DATE) AS date, o.city, o.channel, count(*) AS refunds,
       CAST(sum(r.amount) AS DECIMAL(22,2)) AS refunds_sum
FROM staged_refunds r LEFT JOIN orders_clean o ON r.order_id = o.order_id
GROUP BY ALL
"""

DAILY_SALES_SQL = f"""
WITH {ORDERS_CLEAN_CTES}
SELECT CAST(created_at AS DATE) AS date, city, channel, count(*) AS orders_count,
       count(DISTINCT customer_id) AS unique_customers, CAST(sum(items_sold) AS BIGINT) AS items_sold,
       CAST(sum(total_amount) AS DECIMAL(38,6)) AS gross_revenue
FROM orders_clean GROUP BY ALL
"""

DAILY_LINE_SALES_SQL = f"""
WITH {RECORDS_CTES}
SELECT CAST({ts('l.created_at')} AS DATE) AS date, k.city, l.channel,
       CAST(sum(coalesce(l.qty, 0)) AS BIGINT) AS items_sold,
       CAST(sum(l.qty * l.price) AS DECIMAL(38,6)) AS gross_revenue
FROM lines l JOIN lookup k ON l.customer_id = k.customer_id
WHERE l.payment_status = 'paid' AND l.price > 0
GROUP BY ALL
"""
