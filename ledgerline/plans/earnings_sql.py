"""Expected-result SQL (DuckDB) of the jobs in :mod:`ledgerline.plans.earnings`."""

from ledgerline.plans.common_sql import ORDERS_CLEAN_CTES, SUMMARY_CTES, ts

# Every line is given the rule that removes it, then summed.
LOST_REVENUE_BY_RULE_SQL = f"""
WITH {ORDERS_CLEAN_CTES},
judged AS (
  SELECT r.source_file, r.source_pos, r.order_id, CAST({ts('r.created_at')} AS DATE) AS date,
         CASE WHEN NOT r.paid THEN 'status' WHEN NOT r.valid THEN 'price' WHEN w.order_id IS NULL THEN 'duplicate'
              WHEN l.customer_id IS NULL THEN 'customer' ELSE 'kept' END AS rule
  FROM records r LEFT JOIN winners w USING (source_file, source_pos)
  LEFT JOIN lookup l ON r.customer_id = l.customer_id
),
lost AS (
  SELECT date, rule, order_id, 0 AS amount FROM judged
  UNION ALL
  SELECT date, CASE WHEN rule <> 'status' AND (price IS NULL OR price <= 0) THEN 'price' ELSE rule END, NULL,
         coalesce(qty * price, 0)
  FROM lines JOIN judged USING (source_file, source_pos)
)
SELECT d.date, u.rule, count(DISTINCT l.order_id) AS orders, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(38,6)) AS basket_value
FROM (SELECT DISTINCT date FROM judged) d
CROSS JOIN (VALUES ('status'), ('price'), ('duplicate'), ('customer')) u(rule)
LEFT JOIN lost l ON l.date IS NOT DISTINCT FROM d.date AND l.rule = u.rule
GROUP BY ALL
"""

MONTHLY_SALES_STATEMENT_SQL = f"""
WITH {SUMMARY_CTES},
money AS (
  SELECT date_trunc('month', date) AS month, city, channel, sum(orders_count) AS orders_count, sum(items_sold) AS items_sold,
         sum(gross_revenue_eur) AS gross, sum(refunds_eur) AS refunds, sum(net_revenue_eur) AS net
  FROM summary GROUP BY GROUPING SETS ((month), (month, city), (month, channel), (month, city, channel))
),
buyers AS (
  SELECT date_trunc('month', created_at) AS month, city, channel, count(DISTINCT customer_id) AS unique_customers
  FROM orders_clean WHERE created_at IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL
  GROUP BY GROUPING SETS ((month), (month, city), (month, channel), (month, city, channel))
)
SELECT CAST(m.month AS DATE) AS month, m.city, m.channel, CAST(orders_count AS BIGINT) AS orders_count, unique_customers,
       CAST(items_sold AS BIGINT) AS items_sold, CAST(gross AS DECIMAL(38,2)) AS gross_revenue_eur,
       CAST(refunds AS DECIMAL(38,2)) AS refunds_eur, CAST(net AS DECIMAL(38,2)) AS net_revenue_eur
FROM money m JOIN buyers b
  ON m.month = b.month AND m.city IS NOT DISTINCT FROM b.city AND m.channel IS NOT DISTINCT FROM b.channel
"""

PRODUCT_SALES_SQL = f"""
WITH {ORDERS_CLEAN_CTES}
SELECT i.sku, count(DISTINCT i.order_id) AS orders, CAST(sum(coalesce(i.qty, 0)) AS BIGINT) AS quantity,
       CAST(sum(coalesce(i.qty * i.price, 0)) AS DECIMAL(38,6)) AS revenue
FROM lines i JOIN winners w USING (source_file, source_pos)
WHERE i.price > 0 AND w.customer_id IN (SELECT customer_id FROM lookup)
GROUP BY i.sku
"""

NEW_AND_RETURNING_CUSTOMERS_SQL = f"""
WITH {ORDERS_CLEAN_CTES},
dated AS (
  SELECT customer_id, city, CAST(created_at AS DATE) AS date, total_amount
  FROM orders_clean WHERE created_at IS NOT NULL AND city IS NOT NULL
),
marked AS (
  SELECT d.*, d.date = f.first_date AS is_new
  FROM dated d JOIN (SELECT customer_id, min(date) AS first_date FROM dated GROUP BY ALL) f USING (customer_id)
)
SELECT date, city, count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(round(coalesce(sum(total_amount) FILTER (WHERE is_new), 0), 2) AS DECIMAL(38,2)) AS new_revenue_eur,
       CAST(round(coalesce(sum(total_amount) FILTER (WHERE NOT is_new), 0), 2) AS DECIMAL(38,2)) AS returning_revenue_eur
FROM marked GROUP BY date, city
"""

COMPANION_PRODUCTS_SQL = f"""
WITH {ORDERS_CLEAN_CTES},
bought AS (
  SELECT DISTINCT i.order_id, i.sku
  FROM lines i JOIN winners w USING (source_file, source_pos)
  WHERE i.price > 0 AND i.sku IS NOT NULL AND w.customer_id IN (SELECT customer_id FROM lookup)
),
sold AS (SELECT sku, count(*) AS orders FROM bought GROUP BY sku),
pairs AS (
  SELECT a.sku, b.sku AS companion, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.sku <> b.sku GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY orders_together DESC, companion) AS rank FROM pairs
)
SELECT r.sku, CAST(rank AS INTEGER) AS rank, companion, orders_together, s.orders AS sku_orders,
       CAST(orders_together AS DOUBLE) * (SELECT count(*) FROM orders_clean) / (CAST(s.orders AS DOUBLE) * c.orders) AS lift
FROM ranked r JOIN sold s ON r.sku = s.sku JOIN sold c ON r.companion = c.sku
WHERE rank <= 5
"""

OVER_REFUNDED_ORDERS_SQL = f"""
WITH {ORDERS_CLEAN_CTES}
SELECT o.order_id, o.customer_id, o.total_amount, count(*) AS refunds,
       count(*) - count(DISTINCT r.refund_id) AS repeated_refunds,
       CAST(sum(r.amount) AS DECIMAL(22,2)) AS refunds_sum,
       CAST(o.total_amount + sum(r.amount) AS DECIMAL(38,6)) AS balance
FROM orders_clean o JOIN staged_refunds r ON o.order_id = r.order_id
GROUP BY o.order_id, o.customer_id, o.total_amount
HAVING sum(r.amount) < 0 AND o.total_amount + sum(r.amount) < 0
"""
