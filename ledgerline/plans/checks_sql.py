"""Expected-result SQL (DuckDB) of the jobs in :mod:`ledgerline.plans.checks`."""

from ledgerline.plans.common_sql import ORDERS_CLEAN_CTES, SUMMARY_CTES, amount2, ts
from ledgerline.sources.schemas import ORDER_RECORDS, REFUND_LINES, SHOPPERS

CHECK_UNIQUE_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS rows, count(*) FILTER (WHERE is_active) AS active_rows,
       count(DISTINCT city) AS cities,
       count(DISTINCT {'a': first_name, 'b': last_name, 'c': email, 'd': city, 'e': is_active}) = 1 AS verbatim
FROM shoppers GROUP BY customer_id HAVING count(*) > 1
"""

CHECK_UNIQUE_REFUNDS_SQL = f"""
SELECT refund_id, count(*) AS rows, count(DISTINCT {amount2('amount')}) AS amounts,
       count(DISTINCT {{'a': order_id, 'b': amount, 'c': reason, 'd': created_at}}) = 1 AS verbatim
FROM refund_lines GROUP BY refund_id HAVING count(*) > 1
"""

CHECK_ORDERS_CLEAN_CONSTRAINTS_SQL = f"""
WITH {ORDERS_CLEAN_CTES}
SELECT order_id, 'duplicate_order_id' AS rule FROM orders_clean GROUP BY order_id HAVING count(*) > 1
UNION SELECT order_id, 'null_customer_id' FROM orders_clean WHERE customer_id IS NULL
UNION SELECT order_id, 'null_channel' FROM orders_clean WHERE channel IS NULL
UNION SELECT order_id, 'null_items_sold' FROM orders_clean WHERE items_sold IS NULL
UNION SELECT order_id, 'null_payment_status' FROM orders_clean WHERE payment_status IS NULL
UNION SELECT order_id, 'status_not_paid' FROM orders_clean WHERE payment_status <> 'paid'
"""

CHECK_REFUND_CONSTRAINTS_SQL = f"""
SELECT refund_id, 'duplicate_refund_id' AS rule FROM refund_lines GROUP BY refund_id HAVING count(*) > 1
UNION SELECT refund_id, 'null_order_id' FROM refund_lines WHERE order_id IS NULL
UNION SELECT refund_id, 'null_amount' FROM refund_lines WHERE {amount2('amount')} IS NULL
UNION SELECT refund_id, 'null_created_at' FROM refund_lines WHERE {ts('created_at')} IS NULL
"""

CHECK_SUMMARY_CONSTRAINTS_SQL = f"""
WITH {SUMMARY_CTES}
SELECT date, city, channel, 'duplicate_key' AS rule FROM summary GROUP BY date, city, channel HAVING count(*) > 1
UNION SELECT date, city, channel, 'null_date' FROM summary WHERE date IS NULL
UNION SELECT date, city, channel, 'null_channel' FROM summary WHERE channel IS NULL
UNION SELECT date, city, channel, 'null_measure' FROM summary
  WHERE orders_count IS NULL OR unique_customers IS NULL OR items_sold IS NULL
     OR gross_revenue_eur IS NULL OR refunds_eur IS NULL OR net_revenue_eur IS NULL
"""

_REQUIRED = {
    "shoppers": ["customer_id", "is_active"],
    "order_records": ["order_id", "customer_id", "channel", "payment_status"],
    "refund_lines": ["refund_id", "order_id", "amount", "created_at"],
}


def _null_counts(table: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {str(c in _REQUIRED[table]).lower()} AS required FROM {table}"
        for c in columns
    )


CHECK_NOT_NULL_INPUTS_SQL = "\nUNION ALL ".join(
    _null_counts(t, [f.name for f in s.fields])
    for t, s in (("shoppers", SHOPPERS), ("order_records", ORDER_RECORDS), ("refund_lines", REFUND_LINES))
)

REFUND_ORPHANS_SQL = f"""
WITH {ORDERS_CLEAN_CTES}
SELECT r.refund_id, r.order_id, r.amount,
       EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = r.order_id) AS known_order
FROM staged_refunds r
WHERE NOT EXISTS (SELECT 1 FROM orders_clean c WHERE c.order_id = r.order_id)
"""

ORDER_CUSTOMER_ORPHANS_SQL = f"""
WITH {ORDERS_CLEAN_CTES}
SELECT w.order_id, w.customer_id,
       CASE WHEN w.customer_id IS NULL THEN 'null_customer'
            WHEN NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = w.customer_id) THEN 'unknown_customer'
            ELSE 'inactive_customer' END AS reason,
       CAST(w.total_amount AS DECIMAL(32,6)) AS total_amount
FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM orders_clean c WHERE c.order_id = w.order_id)
"""

SUMMARY_INVARIANT_VIOLATIONS_SQL = f"""
WITH {SUMMARY_CTES}
SELECT date, city, channel, 'net_mismatch' AS rule FROM summary
  WHERE abs(net_revenue_eur - (gross_revenue_eur + refunds_eur)) > 0.01
UNION ALL SELECT date, city, channel, 'customers_exceed_orders' FROM summary WHERE unique_customers > orders_count
UNION ALL SELECT date, city, channel, 'no_orders' FROM summary WHERE orders_count < 1
UNION ALL SELECT date, city, channel, 'refund_positive' FROM summary WHERE refunds_eur > 0
"""

LOST_REFUNDS_SQL = f"""
WITH {SUMMARY_CTES}
SELECT * FROM (
  SELECT r.refund_id, r.order_id, r.amount, CAST(r.created_at AS DATE) AS date,
         CASE WHEN NOT EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = r.order_id) THEN 'unknown_order'
              WHEN c.order_id IS NULL THEN 'order_not_clean'
              WHEN r.created_at IS NULL THEN 'no_date'
              WHEN c.city IS NULL OR c.channel IS NULL THEN 'null_group_key'
              WHEN NOT EXISTS (SELECT 1 FROM summary s WHERE s.date = CAST(r.created_at AS DATE)
                               AND s.city = c.city AND s.channel = c.channel) THEN 'no_sale_that_day'
         END AS lost_reason
  FROM staged_refunds r LEFT JOIN orders_clean c ON r.order_id = c.order_id
) WHERE lost_reason IS NOT NULL
"""

INPUT_PRESENCE_CHECK_SQL = """
SELECT 'shoppers' AS input, count(*) AS rows, count(*) > 0 AS present FROM shoppers
UNION ALL SELECT 'order_records', count(*), count(*) > 0 FROM order_records
UNION ALL SELECT 'refund_lines', count(*), count(*) > 0 FROM refund_lines
"""

