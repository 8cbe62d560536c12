"""Clean orders, refunds and the daily summary as named tables of the session catalog.

The named tables are the boundary between two steps: the first publishes clean orders and
refunds, the second computes the summary from what can be queried under these names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import business_date
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import summarize
from ledgerline.plans.cleaning import clean_orders
from ledgerline.plans.layout import output_area
from ledgerline.sources.tables import load_inputs, read_catalog_table, write_catalog_table

#: The published tables, each with the amount that its volume check adds up.
AMOUNTS = {"orders_clean": "total_amount", "refunds": "amount", "daily_city_sales": "net_revenue_eur"}


def table_volumes(spark: SparkSession) -> DataFrame:
    """Rows and exact amount of each named table by business day, as ``table_name, date,
    rows, amount``; rows without a date form a group of their own."""
    volumes = None
    for name, amount in AMOUNTS.items():
        table = read_catalog_table(spark, name)
        day = F.col("date") if "date" in table.columns else business_date(F.col("created_at"))
        by_day = table.groupBy(day.alias("date")).agg(
            F.count("*").alias("rows"), F.sum(amount).cast("decimal(38,6)").alias("amount")
        )
        by_day = by_day.select(F.lit(name).alias("table_name"), "date", "rows", "amount")
        volumes = by_day if volumes is None else volumes.unionByName(by_day)
    return volumes


def publish_sales_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the named tables ``orders_clean``, ``refunds`` and ``daily_city_sales`` in the
    current database, and return their volumes by business day."""
    inputs = load_inputs(spark, tables_dir, require=("shoppers", "order_records", "refund_lines"))
    area = output_area(spark, tables_dir, "named")
    orders = clean_orders(inputs.order_records, inputs.shoppers)
    write_catalog_table(orders, "orders_clean", area.table("orders_clean"))
    write_catalog_table(stage_refunds(inputs.refund_lines), "refunds", area.table("refunds"))
    summary = summarize(read_catalog_table(spark, "orders_clean"), read_catalog_table(spark, "refunds"))
    write_catalog_table(summary, "daily_city_sales", area.table("daily_city_sales"))
    return table_volumes(spark)
