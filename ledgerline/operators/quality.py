"""Data-quality reports on text variants and refund reasons.

The rules compare text exactly, so a town or channel written two ways splits
its summary groups, and a status written other than exactly ``paid`` drops the
order.  These reports put numbers on such variants so they can be fixed where
the data is produced.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import business_date
from ledgerline.operators.customers import active_customers
from ledgerline.operators.orders import PAID, with_measures
from ledgerline.sources.schemas import SUMMARY_KEY


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form (composed accents), vectorised over Arrow batches."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def canonical_text(c: Column) -> Column:
    """Blanks trimmed, lower case, composed Unicode: the form under which two
    spellings of one value are the same."""
    return nfc(F.lower(F.trim(c)))


def city_variant_report(shoppers: DataFrame) -> DataFrame:
    """City texts of the customer file that share their canonical form with
    another text: per text, its canonical form, rows, distinct customers and the
    number of texts of that canonical form."""
    per_text = (
        shoppers.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"))
        .withColumn("canonical_city", canonical_text(F.col("city")))
    )
    variants = per_text.groupBy("canonical_city").agg(F.count(F.lit(1)).alias("variants"))
    return (
        per_text.join(variants, "canonical_city")
        .where(F.col("variants") > 1)
        .select("city", "canonical_city", "rows", "customers", "variants")
    )


def channel_variant_report(orders_clean: DataFrame) -> DataFrame:
    """Per channel text of the clean orders: its canonical form, whether it
    differs from it, orders and exact gross revenue."""
    return (
        orders_clean.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,6)").alias("gross_revenue"))
        .withColumn("canonical_channel", F.lower(F.trim(F.col("channel"))))
        .select(
            "channel",
            "canonical_channel",
            F.coalesce(F.col("channel") != F.col("canonical_channel"), F.lit(False)).alias("is_variant"),
            "orders",
            "gross_revenue",
        )
    )


def status_variant_report(records: DataFrame) -> DataFrame:
    """Per payment status text: records, records with a valid item, their exact
    basket value, whether the text is exactly ``paid``, and whether it only
    looks like it (so its orders are dropped by the exact rule)."""
    m = with_measures(records)
    canonical = F.lower(F.trim(F.col("payment_status")))
    return (
        m.groupBy("payment_status")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("valid_items") > 0).alias("with_valid_item"),
            F.sum("total_amount").cast("decimal(38,6)").alias("basket_value"),
        )
        .select(
            "payment_status",
            "records",
            "with_valid_item",
            "basket_value",
            F.coalesce(F.col("payment_status") == F.lit(PAID), F.lit(False)).alias("exactly_paid"),
            F.coalesce((canonical == F.lit(PAID)) & (F.col("payment_status") != F.lit(PAID)), F.lit(False)).alias(
                "looks_paid"
            ),
        )
    )


def refunds_by_reason(staged: DataFrame, orders_clean: DataFrame, summary: DataFrame) -> DataFrame:
    """Per refund date and reason: refund rows and exact sum, and how many of
    them (and how much) reach a row of the daily summary.  A refund counts when
    its own date and its clean order's city and channel name a summary row."""
    keys = summary.select(*SUMMARY_KEY).withColumn("_sold", F.lit(True))
    refunds = (
        staged.select("order_id", "reason", "amount", business_date(F.col("created_at")).alias("date"))
        .join(orders_clean.select("order_id", "city", "channel"), "order_id", "left")
        .join(keys, SUMMARY_KEY, "left")
    )
    counted = F.col("_sold").isNotNull()
    return refunds.groupBy("date", "reason").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("amount").alias("amount"),
        F.count_if(counted).alias("counted_refunds"),
        F.sum(F.when(counted, F.col("amount"))).alias("counted_amount"),
    )


def customer_city_changes(shoppers: DataFrame, winners: DataFrame) -> DataFrame:
    """Customers whose active rows name several cities: one row per city, whether
    the customer lookup chooses it, and the customer's clean orders.

    ``winners`` holds one valid record per order.  All winners of a listed customer
    are clean orders, as the customer has an active row, so they are counted per
    customer before any join.
    """
    customer = Window.partitionBy("customer_id")
    cities = (
        active_customers(shoppers)
        .where(F.col("city").isNotNull())
        .distinct()
        .select(
            "customer_id",
            "city",
            (F.col("city") == F.min("city").over(customer)).alias("chosen"),
            F.count(F.lit(1)).over(customer).alias("_cities"),
        )
        .where(F.col("_cities") >= 2)
    )
    orders = winners.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return cities.join(orders, "customer_id", "left").select(
        "customer_id", "city", "chosen", F.coalesce("orders", F.lit(0)).alias("orders")
    )
