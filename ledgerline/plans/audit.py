"""Run-monitoring jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import audit
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import summarize
from ledgerline.plans.cleaning import clean_orders
from ledgerline.sources.tables import load_inputs, read_table


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each cleaning stage."""
    i = load_inputs(spark, tables_dir)
    return audit.stage_counts(
        i.shoppers,
        i.order_records,
        i.refund_lines,
        clean_orders(i.order_records, i.shoppers),
    )


def stage_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered order file, records passing each cleaning stage."""
    i = load_inputs(spark, tables_dir)
    return audit.stage_counts_by_file(i.order_records, i.shoppers)


def duplicate_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids delivered more than once and how their copies differ."""
    return audit.duplicate_order_report(read_table(spark, tables_dir, "order_records"))


def late_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered in a file dated after their business date."""
    return audit.late_order_records(read_table(spark, tables_dir, "order_records"))


def affected_days_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business dates touched by each delivered file."""
    return audit.affected_days_by_file(read_table(spark, tables_dir, "order_records"))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    return summarize(clean_orders(i.order_records, i.shoppers), stage_refunds(i.refund_lines))


def summary_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of the daily summary in key order."""
    return audit.summary_preview(_summary(spark, tables_dir), n)


def summary_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business dates of the summary with their file keys."""
    return audit.summary_dates(_summary(spark, tables_dir))
