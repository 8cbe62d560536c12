"""The daily consolidation jobs over a folder of input tables.

Each job takes a session and the folder holding ``shoppers``, ``order_records``
and ``refund_lines`` and returns a DataFrame.  Jobs that publish write their
tables to the folder's output area (see :mod:`ledgerline.plans.layout`) and
return the stored rows, so reading the result never recomputes the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import business_date
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import raw_daily_summary as raw_summary
from ledgerline.operators.summary import summarize
from ledgerline.plans.cleaning import CleaningStages, clean_orders
from ledgerline.plans.layout import output_area
from ledgerline.sources.schemas import ORDERS_CLEAN, SUMMARY, SUMMARY_KEY
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import load_inputs

log = logging.getLogger(__name__)

ORDER_DATE = "order_date"


def read_stored(spark: SparkSession, path: str, schema: T.StructType, extra: T.StructType | None = None) -> DataFrame:
    """Read a stored table back with its declared schema and column order."""
    full = T.StructType(list(schema.fields) + (list(extra.fields) if extra else []))
    return spark.read.schema(full).parquet(path).select(*[f.name for f in schema.fields])


def store_orders_clean(orders: DataFrame, path: str) -> None:
    """Write ``orders_clean`` partitioned by order date, replacing the table."""
    write_table(orders.withColumn(ORDER_DATE, business_date(F.col("created_at"))), path, partition_by=[ORDER_DATE])


def read_orders_clean(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, ORDERS_CLEAN, T.StructType([T.StructField(ORDER_DATE, T.DateType())]))




def orders_clean_job(spark: SparkSession, tables_dir: str, dedup: str = "first_valid") -> DataFrame:
    """Clean the raw order records and store ``orders_clean``, replacing it.

    Stops before writing when the customer or order input is missing or empty,
    and logs the row count of every cleaning stage.
    """
    inputs = load_inputs(spark, tables_dir, require=("shoppers", "order_records"))
    stages = CleaningStages()
    orders = clean_orders(inputs.order_records, inputs.shoppers, dedup, stages)
    name = "orders_clean" if dedup == "first_valid" else f"orders_clean_{dedup}"
    path = output_area(spark, tables_dir).table(name)
    store_orders_clean(orders, path)
    stored = read_orders_clean(spark, path)
    log.info("orders_clean stage counts: %s", stages.counts())
    return stored


def orders_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders with the first-valid duplicate rule (stored)."""
    return orders_clean_job(spark, tables_dir, "first_valid")


def orders_clean_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders where the first record of an order decides (stored)."""
    return orders_clean_job(spark, tables_dir, "first_seen")


def orders_clean_merge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders where valid copies add their baskets together (stored)."""
    return orders_clean_job(spark, tables_dir, "merge_lines")


def summary_from_inputs(
    spark: SparkSession,
    tables_dir: str,
    dedup: str = "first_valid",
    null_keys: str = "drop",
    rounding: str = "half_up",
    customers: str = "exact",
) -> DataFrame:
    """The daily summary computed from the raw inputs, lazily."""
    inputs = load_inputs(spark, tables_dir, require=("shoppers", "order_records", "refund_lines"))
    refunds = stage_refunds(inputs.refund_lines)
    orders = clean_orders(inputs.order_records, inputs.shoppers, dedup, staged_refunds=refunds)
    return summarize(orders, null_keys=null_keys, rounding=rounding, customers=customers)


def store_summary(summary: DataFrame, path: str) -> None:
    """Write a summary table ordered by date, city and channel, replacing it."""
    write_table(summary, path, sort_by=SUMMARY_KEY)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, SUMMARY)


def _summary_job(spark: SparkSession, tables_dir: str, name: str, **rules) -> DataFrame:
    summary = summary_from_inputs(spark, tables_dir, **rules)
    path = output_area(spark, tables_dir).table(name)
    store_summary(summary, path)
    return read_summary(spark, path).orderBy(*SUMMARY_KEY)


def daily_city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship daily summary per date, city and channel (stored)."""
    return _summary_job(spark, tables_dir, "daily_city_sales")


def daily_city_sales_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary over orders cleaned with the first-seen rule (stored)."""
    return _summary_job(spark, tables_dir, "daily_city_sales_first_seen", dedup="first_seen")


def daily_city_sales_merge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary over orders cleaned with the line-merging rule (stored)."""
    return _summary_job(spark, tables_dir, "daily_city_sales_merge_lines", dedup="merge_lines")


def daily_city_sales_keep_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary keeping groups with a null date, city or channel (stored)."""
    return _summary_job(spark, tables_dir, "daily_city_sales_keep_null_keys", null_keys="keep")


def daily_city_sales_half_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary rounded half to even, the legacy rule (stored)."""
    return _summary_job(spark, tables_dir, "daily_city_sales_half_even", rounding="half_even")


def daily_city_sales_approx_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary with approximate distinct customers (stored)."""
    return _summary_job(spark, tables_dir, "daily_city_sales_approx_customers", customers="approx")


def raw_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draft summary with no cleaning rules and approximate customers."""
    i = load_inputs(spark, tables_dir)
    return raw_summary(i.order_records, i.shoppers, i.refund_lines)
