"""Customer-side rules: active rows, the repeatable city lookup, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_customers(shoppers: DataFrame) -> DataFrame:
    """Rows whose ``is_active`` is true (false and null dropped), id and city
    only; repeated rows stay, so the result is a multiset."""
    return shoppers.where(F.coalesce(F.col("is_active"), F.lit(False))).select("customer_id", "city")


def customer_lookup(shoppers: DataFrame) -> DataFrame:
    """One row per customer id with an active row, with one repeatable city.

    Among the active rows of an id the smallest non-null city wins, comparing
    text by code points with no trimming or folding, so repeated customer rows
    can never multiply orders.  ``min`` aggregates partially on the map side,
    so an id with very many rows is collapsed before the shuffle.
    """
    return active_customers(shoppers).groupBy("customer_id").agg(F.min("city").alias("city"))


def join_active_customers(orders: DataFrame, shoppers: DataFrame, how: str = "inner") -> DataFrame:
    """Join orders to the city of their active customer.

    A lookup below the broadcast threshold is broadcast after it was measured.  Beyond it,
    adaptive execution splits the orders of a very busy customer over several tasks.  It does
    so only where both sides reach the join straight from a shuffle, so the lookup's key is
    computed after its aggregation: the aggregation's own partitioning then doesn't serve
    the join, and the lookup, one narrow row per customer, is shuffled once more.
    """
    key = F.concat("customer_id", F.lit("")).alias("customer_id")
    return orders.join(customer_lookup(shoppers).select(key, "city"), "customer_id", how)


def enrich_city(records: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Attach city and activity to every record without dropping any.

    Each record pairs with every shoppers row of its customer id, whatever the
    activity flag, as the uncleaned draft does; a record without a match keeps
    one row with null city.
    """
    cust = shoppers.select("customer_id", "city", "is_active")
    return records.join(cust, "customer_id", "left").select(
        "source_file", "source_pos", "order_id", "customer_id", "channel", "city", "is_active"
    )
