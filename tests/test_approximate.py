"""Approximate distinct customers stay within the allowed error."""

from __future__ import annotations

from ledgerline.plans import daily
from tests.conftest import duck

def within(estimate, exact):
    return estimate >= 0 and abs(estimate - exact) <= max(1, 0.15 * exact)


def test_approximate_summary_keeps_every_other_value(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    exact = {(r[0], r[1], r[2]): tuple(r[3:]) for r in daily.daily_city_sales(spark, tables).collect()}
    approx = {(r[0], r[1], r[2]): tuple(r[3:]) for r in daily.daily_city_sales_approx_customers(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a[0] == e[0] and a[2:] == e[2:]
        assert within(a[1], e[1])


_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
    "AND substr({c}, 12, 2) <= '23' THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
)

# Brute force: every record x customer-row pair is built, every refund is paired
# with every pair of its order.
RAW_BRUTE_FORCE_SQL = f"""
WITH pairs AS (
  SELECT r.order_id, r.customer_id, r.channel, s.city,
         CAST({_TS.format(c="r.created_at")} AS DATE) AS date,
         list_sum(list_transform(list_filter(r.items, lambda x: x IS NOT NULL), lambda x: CAST(x.qty AS BIGINT))) AS items,
         list_sum(list_transform(list_filter(r.items, lambda x: x IS NOT NULL),
                  lambda x: x.qty * TRY_CAST(CAST(x.unit_price AS VARCHAR) AS DECIMAL(18,6)))) AS gross
  FROM order_records r LEFT JOIN shoppers s ON r.customer_id = s.customer_id
),
sales AS (
  SELECT date, city, channel, count(*) AS orders_count, count(DISTINCT customer_id) AS customers,
         sum(items) AS items_sold, sum(gross) AS gross
  FROM pairs GROUP BY ALL
),
refunds AS (
  SELECT CAST({_TS.format(c="f.created_at")} AS DATE) AS date, p.city, p.channel,
         sum(TRY_CAST(CAST(f.amount AS VARCHAR) AS DECIMAL(12,2))) AS refunds
  FROM refund_lines f JOIN pairs p ON f.order_id = p.order_id
  GROUP BY ALL
)
SELECT s.date, s.city, s.channel, s.orders_count, s.customers, CAST(s.items_sold AS BIGINT),
       CAST(round(s.gross, 2) AS DECIMAL(18,2)), CAST(round(coalesce(r.refunds, 0), 2) AS DECIMAL(18,2)),
       CAST(round(s.gross + coalesce(r.refunds, 0), 2) AS DECIMAL(18,2))
FROM sales s LEFT JOIN refunds r ON s.date = r.date AND s.city = r.city AND s.channel = r.channel
"""


def test_raw_draft_equals_brute_force_pairs(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = {(r["date"], r["city"], r["channel"]): r for r in daily.raw_daily_summary(spark, tables).collect()}
    want = duck(tables).sql(RAW_BRUTE_FORCE_SQL).fetchall()
    assert len(got) == len(want)
    for date, city, channel, orders, customers, items, gross, refunds, net in want:
        row = got[(date, city, channel)]
        assert (row["orders_count"], row["items_sold"]) == (orders, items)
        assert (row["gross_revenue_eur"], row["refunds_eur"], row["net_revenue_eur"]) == (gross, refunds, net)
        assert within(row["unique_customers"], customers)
