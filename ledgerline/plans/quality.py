"""Data-quality report jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import summarize
from ledgerline.plans.cleaning import clean_orders, winning_records
from ledgerline.sources.tables import load_inputs, read_table


def city_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer city texts that are spellings of one town."""
    return quality.city_variant_report(read_table(spark, tables_dir, "shoppers"))


def channel_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel texts of the clean orders and the revenue each carries."""
    i = load_inputs(spark, tables_dir)
    return quality.channel_variant_report(clean_orders(i.order_records, i.shoppers))


def status_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment status texts and the basket value the exact rule keeps or drops."""
    return quality.status_variant_report(read_table(spark, tables_dir, "order_records"))


def refunds_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds per date and reason, and the part the summary counts."""
    i = load_inputs(spark, tables_dir)
    orders = clean_orders(i.order_records, i.shoppers)
    staged = stage_refunds(i.refund_lines)
    return quality.refunds_by_reason(staged, orders, summarize(orders, staged))


def customer_city_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with several cities and the orders that the choice moves."""
    i = load_inputs(spark, tables_dir, require=("shoppers", "order_records"))
    return quality.customer_city_changes(i.shoppers, winning_records(i.order_records))
