"""Expected-result SQL (DuckDB) of the jobs in :mod:`ledgerline.plans.quality`."""

from ledgerline.plans.common_sql import RECORDS_CTES, SUMMARY_CTES

CITY_VARIANT_REPORT_SQL = """
WITH per_text AS (
  SELECT city, count(*) AS rows, count(DISTINCT customer_id) AS customers,
         nfc_normalize(lower(trim(city, ' '))) AS canonical_city
  FROM shoppers WHERE city IS NOT NULL GROUP BY city
),
variants AS (SELECT canonical_city, count(*) AS variants FROM per_text GROUP BY canonical_city)
SELECT p.city, p.canonical_city, p.rows, p.customers, v.variants
FROM per_text p JOIN variants v ON p.canonical_city = v.canonical_city
WHERE v.variants > 1
"""

CHANNEL_VARIANT_REPORT_SQL = f"""
WITH {SUMMARY_CTES}
SELECT channel, lower(trim(channel, ' ')) AS canonical_channel,
       coalesce(channel <> lower(trim(channel, ' ')), false) AS is_variant,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,6)) AS gross_revenue
FROM orders_clean GROUP BY channel
"""

STATUS_VARIANT_REPORT_SQL = f"""
WITH {RECORDS_CTES}
SELECT payment_status, count(*) AS records, count(*) FILTER (WHERE valid_items > 0) AS with_valid_item,
       CAST(sum(total_amount) AS DECIMAL(38,6)) AS basket_value,
       coalesce(payment_status = 'paid', false) AS exactly_paid,
       coalesce(lower(trim(payment_status, ' ')) = 'paid' AND payment_status <> 'paid', false) AS looks_paid
FROM records GROUP BY payment_status
"""

REFUNDS_BY_REASON_SQL = f"""
WITH {SUMMARY_CTES},
flagged AS (
  SELECT CAST(r.created_at AS DATE) AS date, r.reason, r.amount, s.date IS NOT NULL AS counted
  FROM staged_refunds r
  LEFT JOIN orders_clean o ON r.order_id = o.order_id
  LEFT JOIN summary s ON s.date = CAST(r.created_at AS DATE) AND s.city = o.city AND s.channel = o.channel
)
SELECT date, reason, count(*) AS refunds, CAST(sum(amount) AS DECIMAL(22,2)) AS amount,
       count(*) FILTER (WHERE counted) AS counted_refunds,
       CAST(sum(amount) FILTER (WHERE counted) AS DECIMAL(22,2)) AS counted_amount
FROM flagged GROUP BY ALL
"""

CUSTOMER_CITY_CHANGES_SQL = f"""
WITH {SUMMARY_CTES}
SELECT DISTINCT s.customer_id, s.city, s.city = l.city AS chosen,
       (SELECT count(*) FROM orders_clean o WHERE o.customer_id = s.customer_id) AS orders
FROM shoppers s JOIN lookup l ON s.customer_id IS NOT DISTINCT FROM l.customer_id
WHERE s.is_active AND s.city IS NOT NULL AND EXISTS (
  SELECT 1 FROM shoppers o
  WHERE o.is_active AND o.customer_id IS NOT DISTINCT FROM s.customer_id AND o.city <> s.city)
"""
