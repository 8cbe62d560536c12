"""The daily city and channel summary, its sales side and the uncleaned draft.

The summary reads the clean orders once: every order brings its refunds,
summed per refund day, and contributes one sale row plus one row per refund
day; a single aggregation per (date, city, channel) then produces every
measure.  Refund sums per (order, date) are combined on the map side before
they travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Column

from ledgerline.functions import MONEY_TYPE, amount2, business_date, parse_local_timestamp, price6, round_money
from ledgerline.sources.schemas import SUMMARY_COLUMNS, SUMMARY_KEY

NULL_KEY_MODES = ("drop", "keep")
CUSTOMER_COUNT_MODES = ("exact", "approx")


def _with_date(orders_clean: DataFrame) -> DataFrame:
    return orders_clean.withColumn("date", business_date(F.col("created_at")))


def _distinct_customers(mode: str, column: Column | None = None) -> Column:
    column = F.col("customer_id") if column is None else column
    if mode == "exact":
        return F.count_distinct(column)
    if mode == "approx":
        return F.hll_sketch_estimate(F.hll_sketch_agg(column))
    raise ValueError(f"unknown customer count mode {mode!r}; use one of {CUSTOMER_COUNT_MODES}")


def daily_sales(orders_clean: DataFrame, customers: str = "exact") -> DataFrame:
    """Orders, distinct customers, items and exact gross revenue per (date,
    city, channel); null values form their own groups."""
    return (
        _with_date(orders_clean)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            _distinct_customers(customers).alias("unique_customers"),
            F.sum("items_sold").alias("items_sold"),
            F.sum("total_amount").alias("gross_revenue"),
        )
    )


# Refunds of one order summed per refund date.
REFUND_DAYS_TYPE = "array<struct<date:date,amount:decimal(22,2)>>"


def refund_days(staged_refunds: DataFrame) -> DataFrame:
    """Per order id, its refunds summed per refund date, as a list of
    ``struct<date, amount>``.  Refunds are summed per (order, date) on the map
    side first, so the list is bounded by the number of calendar days, however
    many refunds an order has; refunds without a date never count."""
    return (
        staged_refunds.select("order_id", "amount", business_date(F.col("created_at")).alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("order_id", "date")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("date", "amount")).alias("refund_days"))
    )


def with_refund_days(orders: DataFrame, staged_refunds: DataFrame) -> DataFrame:
    """Orders with their :func:`refund_days`.  Where the orders come grouped by order id, as
    after their copies are removed, they are not shuffled again."""
    return orders.join(refund_days(staged_refunds), "order_id", "left")


def contributions(
    orders_clean: DataFrame, staged_refunds: DataFrame | None = None, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """What each clean order adds to the summary: a row for its sale under its own ``date``
    and one for its refunds of each day under that day, with ``extra_columns``.  Without
    ``staged_refunds``, the orders have their ``refund_days`` already."""
    orders = orders_clean if staged_refunds is None else with_refund_days(orders_clean, staged_refunds)
    keyed = F.col("city").isNotNull() & F.col("channel").isNotNull()
    sale = F.struct(
        F.lit(True).alias("sale"),
        business_date(F.col("created_at")).alias("date"),
        F.col("amount_zero").alias("refund"),
    )
    none = F.array().cast(REFUND_DAYS_TYPE)
    refunds = F.transform(
        F.when(keyed, F.coalesce(F.col("refund_days"), none)).otherwise(none),
        lambda r: F.struct(F.lit(False).alias("sale"), r["date"].alias("date"), r["amount"].alias("refund")),
    )
    return orders.withColumn("amount_zero", F.lit(None).cast("decimal(22,2)")).select(
        *extra_columns,
        "city",
        "channel",
        "customer_id",
        "items_sold",
        "total_amount",
        F.inline(F.concat(F.array(sale), refunds)),
    )


def sum_up(
    contributions: DataFrame,
    null_keys: str = "drop",
    rounding: str | None = "half_up",
    customers: str = "exact",
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """The summary of :func:`contributions`; see :func:`summarize` for the rules."""
    if null_keys not in NULL_KEY_MODES:
        raise ValueError(f"unknown null_keys mode {null_keys!r}; use one of {NULL_KEY_MODES}")
    is_sale = F.col("sale")
    groups = contributions.groupBy(*extra_keys, *SUMMARY_KEY).agg(
        F.count_if(is_sale).alias("orders_count"),
        _distinct_customers(customers, F.when(is_sale, F.col("customer_id"))).alias("unique_customers"),
        F.sum(F.when(is_sale, F.col("items_sold"))).alias("items_sold"),
        F.sum(F.when(is_sale, F.col("total_amount"))).alias("gross_revenue"),
        F.sum("refund").alias("refunds"),
    )
    groups = groups.where(F.col("orders_count") > 0)
    if null_keys == "drop":
        groups = groups.where(" AND ".join(f"{k} IS NOT NULL" for k in SUMMARY_KEY))
    refunds_exact = F.coalesce(F.col("refunds"), F.lit(0).cast(MONEY_TYPE))

    def money(c):
        return c.cast("decimal(38,6)") if rounding is None else round_money(c, rounding)

    return groups.select(
        *extra_keys,
        *SUMMARY_KEY,
        "orders_count",
        "unique_customers",
        "items_sold",
        money(F.col("gross_revenue")).alias("gross_revenue_eur"),
        money(refunds_exact).alias("refunds_eur"),
        money(F.col("gross_revenue") + refunds_exact).alias("net_revenue_eur"),
    ).select(*extra_keys, *SUMMARY_COLUMNS)


def summarize(
    orders_clean: DataFrame,
    staged_refunds: DataFrame | None = None,
    null_keys: str = "drop",
    rounding: str | None = "half_up",
    customers: str = "exact",
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """The published daily summary.

    ``null_keys='drop'`` drops groups with a null date, city or channel;
    ``'keep'`` keeps them (they never receive refunds).  Refunds count on their
    own date under their clean order's city and channel; a refund whose group
    has no sale that day is lost.  Net is gross plus refunds, computed exactly;
    the three money columns are rounded to cents only at the end
    (``rounding=None`` keeps the exact sums, as decimal(38,6)).  ``extra_keys``
    are grouped on before the key, to summarise several variants at once.

    The clean orders are read once: each order joins its list of refund days
    (both sides one row per order id), then contributes one sale row under its
    own date and one refund row per refund day under that day, all with its city
    and channel.  A single aggregation per (date, city, channel) produces every
    measure; groups with no sale are dropped, which is where refunds without a
    sale that day are lost.  Orders that have their ``refund_days`` already need no
    ``staged_refunds``.
    """
    rows = contributions(orders_clean, staged_refunds, extra_keys)
    return sum_up(rows, null_keys, rounding, customers, extra_keys)


def daily_line_sales(valid_lines_with_keys: DataFrame) -> DataFrame:
    """Items and exact revenue per (date, city, channel) straight from lines."""
    return valid_lines_with_keys.groupBy(*SUMMARY_KEY).agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0)).cast("bigint")).alias("items_sold"),
        F.sum("line_amount").cast("decimal(38,6)").alias("gross_revenue"),
    )


def _sum_present(items: Column, term) -> Column:
    """Sum of the non-null ``term`` of each element; null when there is none."""
    return F.aggregate(
        items,
        F.lit(None).cast(term[1]),
        lambda acc, x: F.when(term[0](x).isNull(), acc).otherwise(
            (F.coalesce(acc, F.lit(0).cast(term[1])) + term[0](x)).cast(term[1])
        ),
    )


def raw_daily_summary(records: DataFrame, shoppers: DataFrame, refund_lines: DataFrame) -> DataFrame:
    """The draft summary with no cleaning rules.

    Every record counts (any status, copies, any price) and pairs with every
    customer row of its id, so a repeated customer row multiplies it; refunds
    pair with every paired record of their order.  The pairs are never built:
    records are pre-aggregated per (order, customer, channel, date) and customer
    rows per (customer, city), and sums are scaled by the pair multiplicity.
    The order records are read once: each pre-aggregated row, with its refund
    days, contributes one sale row and one refund row per refund day to a single
    aggregation.  Distinct customers are estimated (HyperLogLog++).
    """
    qty_term = (lambda x: F.when(x.isNotNull(), x["qty"].cast("bigint")), "bigint")
    amount_term = (lambda x: F.when(x.isNotNull(), x["qty"] * price6(x["unit_price"])), "decimal(32,6)")
    per_order = (
        records.select(
            "order_id",
            "customer_id",
            "channel",
            business_date(parse_local_timestamp(F.col("created_at"))).alias("date"),
            _sum_present(F.col("items"), qty_term).alias("items"),
            _sum_present(F.col("items"), amount_term).alias("gross"),
        )
        .groupBy("order_id", "customer_id", "channel", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("items").alias("items"), F.sum("gross").alias("gross"))
    )
    mult = shoppers.groupBy("customer_id", "city").agg(F.count(F.lit(1)).alias("mult"))
    staged = refund_lines.select(
        "order_id",
        amount2(F.col("amount")).alias("amount"),
        parse_local_timestamp(F.col("created_at")).alias("created_at"),
    )
    pairs = (
        per_order.join(mult, "customer_id", "left")
        .withColumn("m", F.coalesce(F.col("mult"), F.lit(1)))
        .withColumn("pairs", F.col("n") * F.col("m"))
        .join(refund_days(staged), "order_id", "left")
    )
    keyed = F.col("city").isNotNull() & F.col("channel").isNotNull()
    none = F.array().cast(REFUND_DAYS_TYPE)
    sale = F.struct(
        F.lit(True).alias("sale"), F.col("date").alias("day"), F.lit(None).cast("decimal(38,2)").alias("refund")
    )
    refunds = F.transform(
        F.when(keyed, F.coalesce(F.col("refund_days"), none)).otherwise(none),
        lambda r: F.struct(
            F.lit(False).alias("sale"), r["date"].alias("day"), (r["amount"] * F.col("pairs")).cast("decimal(38,2)").alias("refund")
        ),
    )
    contributions = pairs.select(
        "city", "channel", "customer_id", "pairs", "m", "items", "gross", F.inline(F.concat(F.array(sale), refunds))
    ).withColumnRenamed("day", "date")
    is_sale = F.col("sale")
    groups = (
        contributions.groupBy(*SUMMARY_KEY)
        .agg(
            F.sum(F.when(is_sale, F.col("pairs"))).alias("orders_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(is_sale, F.col("customer_id")))).alias("unique_customers"),
            F.sum(F.when(is_sale, F.col("items") * F.col("m"))).alias("items_sold"),
            F.sum(F.when(is_sale, F.col("gross") * F.col("m"))).alias("gross"),
            F.sum("refund").alias("refunds"),
            F.count_if(is_sale).alias("_sales"),
        )
        .where(F.col("_sales") > 0)
    )
    refunds_exact = F.coalesce(F.col("refunds"), F.lit(0).cast(MONEY_TYPE))
    return groups.select(
        *SUMMARY_KEY,
        F.col("orders_count").cast("bigint").alias("orders_count"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        F.col("items_sold").cast("bigint").alias("items_sold"),
        round_money(F.col("gross")).alias("gross_revenue_eur"),
        round_money(refunds_exact).alias("refunds_eur"),
        round_money(F.col("gross") + refunds_exact).alias("net_revenue_eur"),
    )
