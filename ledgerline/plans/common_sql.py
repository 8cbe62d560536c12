"""Shared DuckDB SQL fragments that state the cleaning and summary rules.

They are an independent statement of the rules, in plain SQL over the three
input tables registered as views (``shoppers``, ``order_records``,
``refund_lines``), used by the tests to check the Spark jobs row for row.
Lines are unnested and grouped back, the brute-force way.
"""

from __future__ import annotations

# Accepted timestamp text layout (the hour is checked separately because the
# SQL cast would read 24:00:00 as midnight of the next day).
TS_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def price6(expr: str) -> str:
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(18,6))"


def amount2(expr: str) -> str:
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(12,2))"


def ts(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{TS_PATTERN}') AND substr({expr}, 12, 2) <= '23' "
        f"THEN TRY_CAST(replace({expr}, 'T', ' ') AS TIMESTAMP) END)"
    )


LINES_CTES = f"""
unnested AS (
  SELECT source_file, source_pos, order_id, payment_status, created_at, customer_id, channel,
         generate_subscripts(items, 1) - 1 AS line_no, unnest(items) AS item
  FROM order_records
),
lines AS (
  SELECT source_file, source_pos, order_id, payment_status, created_at, customer_id, channel,
         CAST(line_no AS INTEGER) AS line_no, item.sku AS sku, item.qty AS qty,
         {price6('item.unit_price')} AS price
  FROM unnested
)"""

RECORDS_CTES = (
    LINES_CTES
    + """,
record_totals AS (
  SELECT source_file, source_pos,
         count(*) FILTER (WHERE price > 0) AS valid_items,
         count(*) FILTER (WHERE price IS NULL OR price <= 0) AS rejected_items,
         sum(coalesce(qty, 0)) FILTER (WHERE price > 0) AS items_sold,
         sum(coalesce(qty * price, 0)) FILTER (WHERE price > 0) AS total_amount
  FROM lines GROUP BY source_file, source_pos
),
records AS (
  SELECT r.*,
         coalesce(t.valid_items, 0) AS valid_items,
         coalesce(t.rejected_items, 0) AS rejected_items,
         coalesce(t.items_sold, 0) AS items_sold,
         coalesce(t.total_amount, 0) AS total_amount,
         coalesce(r.payment_status = 'paid', false) AS paid,
         coalesce(r.payment_status = 'paid', false) AND coalesce(t.valid_items, 0) > 0 AS valid
  FROM order_records r LEFT JOIN record_totals t
    ON r.source_file = t.source_file AND r.source_pos = t.source_pos
),
lookup AS (
  SELECT customer_id, min(city) AS city FROM shoppers WHERE is_active GROUP BY customer_id
)"""
)


def _clean(winners: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT w.order_id, w.customer_id, l.city, w.channel, CAST(w.items_sold AS BIGINT) AS items_sold,
         {ts('w.created_at')} AS created_at, w.payment_status,
         CAST(w.total_amount AS DECIMAL(32,6)) AS total_amount
  FROM {winners} w JOIN lookup l ON w.customer_id = l.customer_id
)"""


ORDERS_CLEAN_CTES = (
    RECORDS_CTES
    + """,
winners AS (
  SELECT * FROM records WHERE valid
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_pos) = 1
),"""
    + _clean("winners", "orders_clean")
    + f""",
staged_refunds AS (
  SELECT refund_id, order_id, {amount2('amount')} AS amount, reason, {ts('created_at')} AS created_at
  FROM refund_lines
)"""
)

FIRST_SEEN_CTES = (
    """,
winners_first_seen AS (
  SELECT * FROM (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_pos) = 1
  ) WHERE valid
),"""
    + _clean("winners_first_seen", "orders_clean_first_seen")
)

MERGE_LINES_CTES = (
    """,
merge_groups AS (
  SELECT order_id, customer_id, channel, created_at, 'paid' AS payment_status,
         sum(items_sold) AS items_sold, sum(total_amount) AS total_amount, min(rk) AS first_rank
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_pos) AS rk
    FROM records WHERE valid
  )
  GROUP BY order_id, customer_id, channel, created_at
),
winners_merge_lines AS (SELECT * FROM merge_groups WHERE first_rank = 1),"""
    + _clean("winners_merge_lines", "orders_clean_merge_lines")
)


def summary_ctes(
    orders: str = "orders_clean",
    name: str = "summary",
    keep_null_keys: bool = False,
    round_fn: str = "round",
) -> str:
    """CTEs ending in ``name``: the daily summary over the clean orders ``orders``."""
    where = "" if keep_null_keys else "WHERE s.date IS NOT NULL AND s.city IS NOT NULL AND s.channel IS NOT NULL"
    return f""",
{name}_sales AS (
  SELECT CAST(created_at AS DATE) AS date, city, channel, count(*) AS orders_count,
         count(DISTINCT customer_id) AS unique_customers, sum(items_sold) AS items_sold,
         sum(total_amount) AS gross
  FROM {orders} GROUP BY ALL
),
{name}_refunds AS (
  SELECT CAST(r.created_at AS DATE) AS date, o.city, o.channel, sum(r.amount) AS refunds
  FROM staged_refunds r JOIN {orders} o ON r.order_id = o.order_id
  GROUP BY ALL
),
{name} AS (
  SELECT s.date, s.city, s.channel,
         CAST(s.orders_count AS BIGINT) AS orders_count,
         CAST(s.unique_customers AS BIGINT) AS unique_customers,
         CAST(s.items_sold AS BIGINT) AS items_sold,
         CAST({round_fn}(s.gross, 2) AS DECIMAL(18,2)) AS gross_revenue_eur,
         CAST({round_fn}(coalesce(f.refunds, 0), 2) AS DECIMAL(18,2)) AS refunds_eur,
         CAST({round_fn}(s.gross + coalesce(f.refunds, 0), 2) AS DECIMAL(18,2)) AS net_revenue_eur
  FROM {name}_sales s LEFT JOIN {name}_refunds f
    ON s.date = f.date AND s.city = f.city AND s.channel = f.channel
  {where}
)"""


SUMMARY_COLS = (
    "date, city, channel, orders_count, unique_customers, items_sold, "
    "gross_revenue_eur, refunds_eur, net_revenue_eur"
)

# The default daily summary, as CTEs ending in ``summary``.
SUMMARY_CTES = ORDERS_CLEAN_CTES + summary_ctes()
