"""Expected-result SQL (DuckDB) of the jobs in :mod:`ledgerline.plans.reconcile`.

The left side is the default summary, the right side the first-seen variant
(or the half-even variant for the rounding comparison).
"""

from ledgerline.plans.common_sql import FIRST_SEEN_CTES, ORDERS_CLEAN_CTES, summary_ctes

MEASURES = ["orders_count", "unique_customers", "items_sold", "gross_revenue_eur", "refunds_eur", "net_revenue_eur"]
MONEY = ["gross_revenue_eur", "refunds_eur", "net_revenue_eur"]

_SIDES = ORDERS_CLEAN_CTES + FIRST_SEEN_CTES + summary_ctes("orders_clean", "l") + summary_ctes("orders_clean_first_seen", "r")

_VALUES = ", ".join(f"l.{m} AS {m}_left, r.{m} AS {m}_right" for m in MEASURES)

_DIFF_KEYS_BODY = f"""
SELECT coalesce(l.date, r.date) AS date,
       CASE WHEN l.date IS NOT NULL OR l.channel IS NOT NULL THEN l.city ELSE r.city END AS city,
       coalesce(l.channel, r.channel) AS channel,
       CASE WHEN l.channel IS NOT NULL AND r.channel IS NOT NULL THEN 'both'
            WHEN l.channel IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS presence,
       {_VALUES}
FROM l FULL OUTER JOIN r
  ON l.date IS NOT DISTINCT FROM r.date AND l.city IS NOT DISTINCT FROM r.city
 AND l.channel IS NOT DISTINCT FROM r.channel
"""

DIFF_KEYS_SQL = f"WITH {_SIDES}\n{_DIFF_KEYS_BODY}"

_OFF = " + ".join(
    f"(CASE WHEN abs({m}_left - {m}_right) <= 0.01 OR ({m}_left IS NULL AND {m}_right IS NULL) THEN 0 ELSE 1 END)"
    for m in MEASURES
)

DIFF_ROWS_SQL = f"""
WITH {_SIDES}, d AS ({_DIFF_KEYS_BODY})
SELECT * FROM (
  SELECT date, city, channel, presence,
         CAST(CASE WHEN presence = 'both' THEN {_OFF} ELSE 6 END AS INTEGER) AS measures_off
  FROM d
) WHERE measures_off > 0
"""

DIFF_COLUMNS_SQL = f"WITH {_SIDES}, d AS ({_DIFF_KEYS_BODY})\n" + "\nUNION ALL ".join(
    f"SELECT date, city, channel, '{m}' AS column_name, CAST(round({m}_left, 2) AS DECIMAL(38,2)) AS left_value, "
    f"CAST(round({m}_right, 2) AS DECIMAL(38,2)) AS right_value FROM d "
    f"WHERE presence = 'both' AND round({m}_left, 2) IS DISTINCT FROM round({m}_right, 2)"
    for m in MEASURES
)

PARITY_BY_DAY_SQL = f"""
WITH {_SIDES}, d AS ({_DIFF_KEYS_BODY}),
off AS (
  SELECT date, count(*) AS rows_off FROM (
    SELECT date, CASE WHEN presence = 'both' THEN {_OFF} ELSE 6 END AS measures_off FROM d
  ) WHERE measures_off > 0 GROUP BY date
),
cl AS (SELECT date, count(*) AS n FROM l GROUP BY date),
cr AS (SELECT date, count(*) AS n FROM r GROUP BY date),
days AS (
  SELECT coalesce(cl.date, cr.date) AS date, coalesce(cl.n, 0) AS rows_left, coalesce(cr.n, 0) AS rows_right
  FROM cl FULL OUTER JOIN cr ON cl.date IS NOT DISTINCT FROM cr.date
)
SELECT days.date, CAST(rows_left AS BIGINT) AS rows_left, CAST(rows_right AS BIGINT) AS rows_right,
       CAST(coalesce(off.rows_off, 0) AS BIGINT) AS rows_off, true AS same_schema,
       rows_left > 0 AND rows_right > 0 AND rows_left = rows_right AND coalesce(off.rows_off, 0) = 0 AS verdict
FROM days LEFT JOIN off ON days.date IS NOT DISTINCT FROM off.date
"""

_ROUNDING_SIDES = ORDERS_CLEAN_CTES + summary_ctes("orders_clean", "l") + summary_ctes("orders_clean", "r", round_fn="round_even")

ROUNDING_MODE_DIFF_SQL = f"WITH {_ROUNDING_SIDES}\n" + "\nUNION ALL ".join(
    f"SELECT l.date, l.city, l.channel, '{m}' AS column_name, l.{m} AS half_up, r.{m} AS half_even "
    f"FROM l JOIN r ON l.date = r.date AND l.city = r.city AND l.channel = r.channel WHERE l.{m} <> r.{m}"
    for m in MONEY
)

CONTROL_TOTALS_SQL = f"""
WITH {ORDERS_CLEAN_CTES}{summary_ctes()},
inputs AS (
  SELECT (SELECT count(*) FROM orders_clean
          WHERE created_at IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL) AS orders,
         (SELECT coalesce(sum(total_amount), 0) FROM orders_clean
          WHERE created_at IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL) AS gross,
         (SELECT coalesce(sum(amount), 0) FROM staged_refunds) AS refunds
)
SELECT 'inputs' AS side, CAST(orders AS BIGINT) AS orders, CAST(round(gross, 2) AS DECIMAL(38,2)) AS gross,
       CAST(round(refunds, 2) AS DECIMAL(38,2)) AS refunds, CAST(round(gross + refunds, 2) AS DECIMAL(38,2)) AS net
FROM inputs
UNION ALL
SELECT 'summary', CAST(coalesce(sum(orders_count), 0) AS BIGINT), CAST(coalesce(sum(gross_revenue_eur), 0) AS DECIMAL(38,2)),
       CAST(coalesce(sum(refunds_eur), 0) AS DECIMAL(38,2)), CAST(coalesce(sum(net_revenue_eur), 0) AS DECIMAL(38,2))
FROM summary
"""
