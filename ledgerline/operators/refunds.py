"""Refund-side rules: staging, attribution to clean orders, daily sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amount2, business_date, parse_local_timestamp


def stage_refunds(refund_lines: DataFrame) -> DataFrame:
    """The refund file as a typed table, unchanged in content: no filtering,
    no deduplication and no sign check.  Amounts are rounded half-up to cents
    from their shortest decimal form; unparsable timestamps become null."""
    return refund_lines.select(
        "refund_id",
        "order_id",
        amount2(F.col("amount")).alias("amount"),
        "reason",
        parse_local_timestamp(F.col("created_at")).alias("created_at"),
    )


def attribute_refunds(staged: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Each refund with its own business date and its clean order's city and
    channel (null when the order is not clean).  ``orders_clean`` has one row
    per order id, so no refund is multiplied."""
    orders = orders_clean.select("order_id", "city", "channel")
    return staged.join(orders, "order_id", "left").select(
        "refund_id",
        "order_id",
        "amount",
        business_date(F.col("created_at")).alias("date"),
        "city",
        "channel",
    )


def daily_refunds(attributed: DataFrame) -> DataFrame:
    """Refund count and exact sum per (date, city, channel); nulls form their
    own groups, so refunds of orders that are not clean gather under null keys."""
    return attributed.groupBy("date", "city", "channel").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("amount").alias("refunds_sum")
    )


def over_refunded_orders(staged: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Clean orders whose refunds exceed their value, with a hint at refunds entered twice.

    Refunds are summed per refund id and then per order, so an order with very many refund
    rows reaches the join as one row, and only orders that lost money do.
    """
    refunds = (
        staged.groupBy("order_id", "refund_id")
        .agg(F.count("*").alias("entries"), F.sum("amount").alias("amount"))
        .groupBy("order_id")
        .agg(
            F.sum("entries").alias("refunds"),
            (F.sum("entries") - F.count("refund_id")).alias("repeated_refunds"),
            F.sum("amount").cast("decimal(22,2)").alias("refunds_sum"),
        )
        .where(F.col("refunds_sum") < 0)
    )
    balance = (F.col("total_amount") + F.col("refunds_sum")).cast("decimal(38,6)")
    return (
        orders_clean.select("order_id", "customer_id", "total_amount")
        .join(refunds, "order_id")
        .withColumn("balance", balance)
        .where(F.col("balance") < 0)
    )
