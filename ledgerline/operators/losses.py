"""What each cleaning rule takes away from the delivered value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import basket_value, business_date, parse_local_timestamp
from ledgerline.operators.customers import join_active_customers
from ledgerline.operators.orders import with_measures
from ledgerline.sources.schemas import RECORD_ORDER

#: The cleaning rules in the order in which they apply.
RULES = ("status", "price", "duplicate", "customer")


def _losses_by_order(records: DataFrame) -> DataFrame:
    """One row per order id and date, with what the first three rules remove there and, where
    the order's first valid record is dated so, ``won``: its value."""
    measured = with_measures(records).select(
        "*",
        business_date(parse_local_timestamp(F.col("created_at"))).alias("date"),
        basket_value(F.col("items")).alias("delivered"),
    )
    unpaid, emptied = ~F.col("paid"), F.col("paid") & ~F.col("valid")
    first = F.min(F.when(F.col("valid"), F.struct(*RECORD_ORDER, "customer_id", "total_amount")))
    per_day = measured.groupBy("order_id", "date").agg(
        F.max(unpaid.cast("int")).alias("status_orders"),
        F.sum(F.when(unpaid, F.col("delivered"))).alias("status_value"),
        F.max(emptied.cast("int")).alias("price_orders"),
        F.sum(F.when(F.col("paid"), F.col("delivered") - F.col("total_amount"))).alias("price_value"),
        F.count_if("valid").alias("valid_records"),
        F.sum(F.when(F.col("valid"), F.col("total_amount"))).alias("valid_value"),
        first.alias("first"),
        F.min("customer_id").alias("any_customer"),
    )
    same = [F.col(f"first.{c}") == F.col(f"winner.{c}") for c in RECORD_ORDER]
    wins = F.coalesce(same[0] & same[1], F.lit(False))
    return (
        per_day.withColumn("winner", F.min("first").over(Window.partitionBy("order_id")))
        .withColumn("won", F.when(wins, F.col("first.total_amount")))
        .withColumns(
            {
                "duplicate_orders": (F.col("valid_records") > F.col("won").isNotNull().cast("int")).cast("int"),
                "duplicate_value": F.col("valid_value") - F.coalesce("won", F.lit(0)),
                # rows that need no customer keep theirs, so that they don't all meet under one null key
                "customer_id": F.when(wins, F.col("first.customer_id")).otherwise(F.col("any_customer")),
            }
        )
    )


def lost_revenue_by_rule(records: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per business date and cleaning rule: the orders of the records that the rule removes whole,
    and the exact value of all basket lines that it removes.

    Every line counts under one rule only, so that a date's four values and its clean revenue
    add up to the value delivered.  Records are summed per order and date before any shuffle,
    and all rules are judged on these sums in one pass.
    """
    active = shoppers.withColumn("city", F.lit(""))
    judged = join_active_customers(_losses_by_order(records), active, "left").withColumns(
        {
            "customer_value": F.when(F.col("city").isNull(), F.col("won")),
            "customer_orders": F.col("customer_value").isNotNull().cast("int"),
        }
    )
    sums = judged.groupBy("date").agg(
        *[F.sum(f"{rule}_orders").alias(f"{rule}_orders") for rule in RULES],
        *[F.sum(f"{rule}_value").alias(f"{rule}_value") for rule in RULES],
    )
    rows = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(f"{rule}_orders").alias("orders"),
            F.coalesce(f"{rule}_value", F.lit(0)).cast("decimal(38,6)").alias("basket_value"),
        )
        for rule in RULES
    ]
    return sums.select("date", F.inline(F.array(*rows)))
