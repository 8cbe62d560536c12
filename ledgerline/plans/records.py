"""Record-level and partial-summary jobs over a folder of input tables.

Each function takes a session and the input folder and returns a DataFrame;
the staging jobs also store their table and return the stored rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import business_date, parse_local_timestamp, price6, valid_items
from ledgerline.operators import customers as cust
from ledgerline.operators import dedup
from ledgerline.operators import orders as ords
from ledgerline.operators import refunds as refs
from ledgerline.operators.summary import daily_line_sales as line_sales
from ledgerline.operators.summary import daily_sales as sales
from ledgerline.plans.cleaning import clean_orders
from ledgerline.plans.daily import read_stored
from ledgerline.plans.layout import output_area
from ledgerline.sources.schemas import STAGED_REFUNDS
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import load_inputs, read_table

log = logging.getLogger(__name__)


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rows of the customer file, id and city only."""
    return cust.active_customers(read_table(spark, tables_dir, "shoppers"))


def customer_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One repeatable city per active customer id."""
    return cust.customer_lookup(read_table(spark, tables_dir, "shoppers"))


def enrich_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order record with the city of each matching customer row."""
    i = load_inputs(spark, tables_dir)
    return cust.enrich_city(i.order_records, i.shoppers)


def paid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records whose status is exactly paid."""
    return ords.paid_orders(read_table(spark, tables_dir, "order_records"))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basket line of every record."""
    return ords.order_lines(read_table(spark, tables_dir, "order_records"))


def valid_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket lines with a price above zero."""
    return ords.valid_order_lines(read_table(spark, tables_dir, "order_records"))


def nonempty_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records still holding a valid line."""
    return ords.nonempty_orders(read_table(spark, tables_dir, "order_records"))


def rejected_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of paid records, stored as the rejected-items table; the
    number of rejected lines is logged."""
    rejected = ords.rejected_items(read_table(spark, tables_dir, "order_records"))
    path = output_area(spark, tables_dir).table("rejected_items")
    write_table(rejected, path)
    stored = spark.read.schema(rejected.schema).parquet(path)
    log.info("rejected basket lines: %d", stored.count())
    return stored


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: valid lines, items sold and exact amount."""
    return ords.order_totals(read_table(spark, tables_dir, "order_records"))


def order_totals_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket totals summed over valid copies sharing order id, customer,
    channel and timestamp text."""
    m = ords.with_measures(read_table(spark, tables_dir, "order_records"))
    return (
        m.where(F.col("valid"))
        .groupBy("order_id", "customer_id", "channel", "created_at")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("items_sold").alias("items_sold"),
            F.sum("total_amount").cast("decimal(32,6)").alias("total_amount"),
        )
    )


def dedup_first_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order id, the first valid record and the number of copies."""
    return dedup.dedup_first_valid(read_table(spark, tables_dir, "order_records"))


def dedup_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order id, its first record and whether that record is valid."""
    return dedup.dedup_first_seen(read_table(spark, tables_dir, "order_records"))


def parse_order_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed timestamps and business dates of the order records."""
    return ords.parse_order_timestamps(read_table(spark, tables_dir, "order_records"))


def stage_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the refund file as a typed table, unchanged in content, replacing
    the previous one; stops first when the refund input is missing or empty."""
    inputs = load_inputs(spark, tables_dir, require=("refund_lines",))
    path = output_area(spark, tables_dir).table("staged_refunds")
    write_table(refs.stage_refunds(inputs.refund_lines), path)
    return read_stored(spark, path, STAGED_REFUNDS)


def _clean_and_staged(spark: SparkSession, tables_dir: str):
    i = load_inputs(spark, tables_dir)
    return i, clean_orders(i.order_records, i.shoppers), refs.stage_refunds(i.refund_lines)


def attribute_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refund with its own date and its clean order's city and channel."""
    _, orders, staged = _clean_and_staged(spark, tables_dir)
    return refs.attribute_refunds(staged, orders)


def daily_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund count and exact sum per date, city and channel, nulls grouped."""
    _, orders, staged = _clean_and_staged(spark, tables_dir)
    return refs.daily_refunds(refs.attribute_refunds(staged, orders))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales side of the summary, exact and unrounded, nulls grouped."""
    i = load_inputs(spark, tables_dir)
    return sales(clean_orders(i.order_records, i.shoppers)).withColumn(
        "gross_revenue", F.col("gross_revenue").cast("decimal(38,6)")
    )


def daily_line_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items and revenue straight from the valid lines of paid records of
    customers with an active row, without deduplication.

    Lines are summed per (customer, date, channel) on the map side before they
    meet the customer lookup, so baskets never cross a shuffle and a very busy
    customer arrives at the join as a handful of partial sums.
    """
    i = load_inputs(spark, tables_dir)
    lines = (
        i.order_records.where(ords.is_paid(F.col("payment_status")))
        .select(
            "customer_id",
            "channel",
            business_date(parse_local_timestamp(F.col("created_at"))).alias("date"),
            F.inline(valid_items(F.col("items"))),
        )
        .withColumn("price", price6(F.col("unit_price")))
        .withColumn("line_amount", (F.col("qty") * F.col("price")).cast("decimal(29,6)"))
    )
    per_customer = lines.groupBy("customer_id", "date", "channel").agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0)).cast("bigint")).alias("qty"),
        F.sum("line_amount").alias("line_amount"),
    )
    keyed = per_customer.join(cust.customer_lookup(i.shoppers), "customer_id", "inner")
    return line_sales(keyed)
