"""Revenue reports over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import has_valid_item, valid_items
from ledgerline.operators import earnings, losses, refunds
from ledgerline.operators.customers import join_active_customers
from ledgerline.operators.dedup import keep_first
from ledgerline.operators.orders import is_paid
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import summarize
from ledgerline.plans.cleaning import clean_orders
from ledgerline.plans.daily import read_orders_clean, store_orders_clean
from ledgerline.plans.layout import output_area
from ledgerline.sources.schemas import RECORD_ORDER
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import RetailInputs, load_inputs


def lost_revenue_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and value that each cleaning rule removes, per business date."""
    i = load_inputs(spark, tables_dir, require=("shoppers", "order_records"))
    return losses.lost_revenue_by_rule(i.order_records, i.shoppers)


def monthly_sales_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end statement by city and channel with subtotals.  The clean orders are stored
    first, as both the daily figures and the customer counts read them."""
    i = load_inputs(spark, tables_dir, require=("shoppers", "order_records", "refund_lines"))
    path = output_area(spark, tables_dir, "statement").table("orders_clean")
    store_orders_clean(clean_orders(i.order_records, i.shoppers), path)
    orders = read_orders_clean(spark, path)
    return earnings.monthly_statement(summarize(orders, stage_refunds(i.refund_lines)), orders)


def winning_positions(inputs: RetailInputs) -> DataFrame:
    """Source file and position of the record behind each clean order, without its basket."""
    valid = inputs.order_records.where(is_paid(F.col("payment_status")) & has_valid_item(F.col("items")))
    narrow = valid.select("order_id", "customer_id", *RECORD_ORDER)
    return join_active_customers(keep_first(narrow, ["order_id"], RECORD_ORDER), inputs.shoppers)


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity and revenue per product over the clean orders."""
    i = load_inputs(spark, tables_dir, require=("shoppers", "order_records"))
    return earnings.product_sales(i.order_records, winning_positions(i))


def companion_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products most often bought in the same order, as suggestions for the shop.  The
    products of each clean order are stored first, as several steps read them."""
    i = load_inputs(spark, tables_dir, require=("shoppers", "order_records"))
    skus = F.array_distinct(F.array_compact(valid_items(F.col("items"))["sku"])).alias("skus")
    baskets = i.order_records.select(*RECORD_ORDER, skus).join(
        winning_positions(i).select(*RECORD_ORDER), RECORD_ORDER, "left_semi"
    )
    path = output_area(spark, tables_dir, "companions").table("baskets")
    write_table(baskets.select("skus"), path)
    return earnings.companion_products(spark.read.schema("skus array<string>").parquet(path))


def over_refunded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders refunded for more than they were worth."""
    i = load_inputs(spark, tables_dir, require=("shoppers", "order_records", "refund_lines"))
    return refunds.over_refunded_orders(stage_refunds(i.refund_lines), clean_orders(i.order_records, i.shoppers))


def new_and_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-time and returning customers with their revenue, per date and city."""
    i = load_inputs(spark, tables_dir, require=("shoppers", "order_records"))
    return earnings.new_and_returning_customers(clean_orders(i.order_records, i.shoppers))
