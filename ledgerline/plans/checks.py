"""Constraint-check and loss-report jobs over a folder of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import checks
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import summarize
from ledgerline.plans.cleaning import clean_orders
from ledgerline.sources.tables import input_presence, load_inputs, read_table

# Columns a row must fill, per input (the declared NOT NULL constraints).
REQUIRED_COLUMNS = {
    "shoppers": ["customer_id", "is_active"],
    "order_records": ["order_id", "customer_id", "channel", "payment_status"],
    "refund_lines": ["refund_id", "order_id", "amount", "created_at"],
}


def check_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids with more than one row in the customer file."""
    return checks.check_unique_customers(read_table(spark, tables_dir, "shoppers"))


def check_unique_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund ids issued more than once."""
    return checks.check_unique_refunds(read_table(spark, tables_dir, "refund_lines"))


def check_orders_clean_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken constraints of the cleaned orders."""
    i = load_inputs(spark, tables_dir)
    return checks.check_orders_clean_constraints(clean_orders(i.order_records, i.shoppers))


def check_refund_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken constraints of the refund file."""
    return checks.check_refund_constraints(read_table(spark, tables_dir, "refund_lines"))


def _summary(i):
    orders = clean_orders(i.order_records, i.shoppers)
    staged = stage_refunds(i.refund_lines)
    return orders, staged, summarize(orders, staged)


def check_summary_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken constraints of the daily summary; empty on correct output."""
    i = load_inputs(spark, tables_dir)
    return checks.check_summary_constraints(_summary(i)[2])


def check_not_null_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every top-level column of the three inputs."""
    i = load_inputs(spark, tables_dir)
    parts = [
        checks.count_nulls(getattr(i, name), name, REQUIRED_COLUMNS[name])
        for name in ("shoppers", "order_records", "refund_lines")
    ]
    return reduce(DataFrame.unionByName, parts)


def refund_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds whose order is absent from the cleaned orders."""
    i = load_inputs(spark, tables_dir)
    return checks.refund_orphans(stage_refunds(i.refund_lines), clean_orders(i.order_records, i.shoppers), i.order_records)


def order_customer_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning orders dropped by the customer lookup, with the reason."""
    i = load_inputs(spark, tables_dir)
    return checks.order_customer_orphans(i.order_records, i.shoppers)


def summary_invariant_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows breaking its arithmetic laws."""
    i = load_inputs(spark, tables_dir)
    return checks.summary_invariant_violations(_summary(i)[2])


def lost_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds the summary drops, with the reason."""
    i = load_inputs(spark, tables_dir)
    orders, staged, summary = _summary(i)
    return checks.lost_refunds(staged, orders, i.order_records, summary)


def input_presence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and presence of each input."""
    return input_presence(spark, tables_dir)
