"""Who and what earns the revenue: months, products and their companions, new and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import TOTAL_TYPE, business_date, price6, round_money, valid_items
from ledgerline.sources.schemas import RECORD_ORDER, SUMMARY_MEASURES

STATEMENT_MONEY = "decimal(38,2)"


def monthly_statement(summary: DataFrame, orders: DataFrame) -> DataFrame:
    """Month totals of a daily summary, by city and channel with subtotals (null stands for all).

    Counts and money are sums of the daily rows, so they tie to the published files to the
    cent.  Customers are counted from the orders behind those rows, once per output row.  Both
    go through one aggregation over grouping sets; customers are reduced to one row per month,
    city and channel before it.
    """
    keys = ["month", "city", "channel"]
    sums = [c for c in SUMMARY_MEASURES if c != "unique_customers"]
    month = lambda date: F.trunc(date, "month").alias("month")
    daily = summary.select(month(F.col("date")), "city", "channel", *sums)
    buyers = (
        orders.select(month(business_date(F.col("created_at"))), "city", "channel", "customer_id")
        .dropna(subset=keys)
        .distinct()
    )
    rows = daily.unionByName(buyers, allowMissingColumns=True)
    levels = [["month"], ["month", "city"], ["month", "channel"], keys]
    totals = rows.groupingSets([[F.col(c) for c in level] for level in levels], *keys).agg(
        *[F.sum(c).alias(c) for c in sums], F.countDistinct("customer_id").alias("unique_customers")
    )
    return totals.select(
        *keys, *[F.col(c).cast(STATEMENT_MONEY).alias(c) if c.endswith("_eur") else F.col(c) for c in SUMMARY_MEASURES]
    )


def product_sales(records: DataFrame, winners: DataFrame) -> DataFrame:
    """Orders, quantity and exact revenue per product over the valid lines of the ``winners``,
    which are given by source file and position.

    Baskets are read late: only once it is known which records count, and by position, so that
    they are shuffled at most once and a busy customer's baskets don't meet in one task.  A
    product on several lines of a basket counts as one order; this is settled inside the
    basket, so no distinct count is needed.
    """
    baskets = records.select(*RECORD_ORDER, valid_items(F.col("items")).alias("lines")).where(F.size("lines") > 0)
    entry = lambda sku, orders, quantity, revenue: F.struct(
        sku.alias("sku"),
        F.lit(orders).cast("bigint").alias("orders"),
        quantity.cast("bigint").alias("quantity"),
        revenue.cast(TOTAL_TYPE).alias("revenue"),
    )
    nothing = F.lit(0)
    qty = lambda x: F.coalesce(x["qty"], nothing)
    amounts = F.transform("lines", lambda x: entry(x["sku"], 0, qty(x), qty(x) * price6(x["unit_price"])))
    products = F.transform(F.array_distinct("lines.sku"), lambda sku: entry(sku, 1, nothing, nothing))
    return (
        baskets.join(winners.select(*RECORD_ORDER), RECORD_ORDER, "left_semi")
        .select(F.inline(F.concat(amounts, products)))
        .groupBy("sku")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
        )
    )


def companion_products(baskets: DataFrame, companions: int = 5) -> DataFrame:
    """For each product, the others that share the most orders with it, ranked.

    ``baskets`` has one row per order with its distinct products in ``skus``; as it is read
    several times, it should be a stored table.  Each pair is built once, in code-point order,
    and counted before the shuffle; only the counts are turned round.  A product's ranking keeps
    its first few rows on the map side, so a product that meets all others stays cheap.
    ``lift`` compares the shared orders with those expected if products met by chance.
    """
    pairs = (
        baskets.select(F.array_sort("skus").alias("skus"))
        .select("skus", F.posexplode("skus").alias("place", "sku"))
        .select("sku", F.explode(F.slice("skus", F.col("place") + 2, F.size("skus"))).alias("companion"))
        .groupBy("sku", "companion")
        .agg(F.count("*").alias("orders_together"))
    )
    both_ways = pairs.select(
        F.inline(
            F.array(
                F.struct("sku", "companion", "orders_together"),
                F.struct(F.col("companion").alias("sku"), F.col("sku").alias("companion"), "orders_together"),
            )
        )
    )
    first = Window.partitionBy("sku").orderBy(F.desc("orders_together"), "companion")
    top = both_ways.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= companions)
    sold = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("sku_orders"))
    sold_with = sold.withColumnsRenamed({"sku": "companion", "sku_orders": "companion_orders"})
    by_chance = F.col("sku_orders").cast("double") * F.col("companion_orders")
    return (
        top.join(sold, "sku")
        .join(sold_with, "companion")
        .select(
            "sku",
            "rank",
            "companion",
            "orders_together",
            "sku_orders",
            (F.col("orders_together").cast("double") * baskets.count() / by_chance).alias("lift"),
        )
    )


def new_and_returning_customers(orders: DataFrame) -> DataFrame:
    """Per date and city: customers on their first buying date and later ones, with revenue.

    Orders are summed per customer, city and date first, so that a customer with very many
    orders brings at most one row per day and city to the search for the first date.
    """
    days = (
        orders.select("customer_id", "city", business_date(F.col("created_at")).alias("date"), "total_amount")
        .dropna(subset=["date", "city"])
        .groupBy("customer_id", "city", "date")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    new = F.col("date") == F.min("date").over(Window.partitionBy("customer_id"))
    money = lambda c: round_money(F.coalesce(F.sum(c), F.lit(0)), to="decimal(38,2)")
    return (
        days.withColumn("new", new)
        .groupBy("date", "city")
        .agg(
            F.count_if("new").alias("new_customers"),
            F.count_if(~F.col("new")).alias("returning_customers"),
            money(F.when(F.col("new"), F.col("revenue"))).alias("new_revenue_eur"),
            money(F.when(~F.col("new"), F.col("revenue"))).alias("returning_revenue_eur"),
        )
    )
