"""Reconciliation jobs: compare the published summary with its variants."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import reconcile
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import contributions, sum_up, summarize
from ledgerline.plans.cleaning import clean_orders, clean_orders_by_rule
from ledgerline.plans.layout import output_area
from ledgerline.sources.schemas import SUMMARY_KEY
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import load_inputs

log = logging.getLogger(__name__)


def _sides(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The default summary (left) and the one under the first-seen duplicate rule (right).

    Both come from one read and one shuffle of the order records, and an order that counts
    under both rules travels once.  The summaries are stored for ``job``, as comparing them
    reads each several times."""
    i = load_inputs(spark, tables_dir)
    orders = clean_orders_by_rule(i.order_records, i.shoppers, stage_refunds(i.refund_lines))
    rows = contributions(orders, extra_columns=("first_seen",)).repartition(*SUMMARY_KEY)
    rules = F.array(F.lit("first_valid"), F.when(F.col("first_seen"), "first_seen"))
    both = sum_up(rows.withColumn("variant", F.explode(F.array_compact(rules))), extra_keys=("variant",))
    path = output_area(spark, tables_dir, job).table("summary_by_rule")
    write_table(both, path)
    stored = spark.read.schema(both.schema).parquet(path)
    left, right = (stored.where(F.col("variant") == v).drop("variant") for v in ("first_valid", "first_seen"))
    return left, right


def diff_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary against its first-seen variant, key by key."""
    return reconcile.diff_keys(*_sides(spark, tables_dir, "diff_keys"))


def diff_rows(spark: SparkSession, tables_dir: str, rtol: float = 0.0, atol: float = 0.01) -> DataFrame:
    """Keys whose rows differ beyond tolerance, stored as a report table; the
    count of differing rows is logged from the stored report."""
    out = reconcile.diff_rows(*_sides(spark, tables_dir, "diff_rows"), rtol=rtol, atol=atol)
    path = output_area(spark, tables_dir).table("diff_rows")
    write_table(out, path)
    stored = spark.read.schema(out.schema).parquet(path)
    log.info("summary rows outside tolerance: %d", stored.count())
    return stored


def diff_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and measure, the values that differ at two decimals."""
    return reconcile.diff_columns(*_sides(spark, tables_dir, "diff_columns"))


def parity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, whether the two summaries agree."""
    return reconcile.parity_by_day(*_sides(spark, tables_dir, "parity_by_day"))


def rounding_mode_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where half-up and half-even rounding differ, from one set of
    exact sums rounded both ways."""
    i = load_inputs(spark, tables_dir)
    orders = clean_orders(i.order_records, i.shoppers, staged_refunds=stage_refunds(i.refund_lines))
    exact = summarize(orders, rounding=None)
    return reconcile.rounding_mode_diff_exact(exact)


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals of the inputs against the summary."""
    i = load_inputs(spark, tables_dir)
    staged = stage_refunds(i.refund_lines)
    exact = summarize(clean_orders(i.order_records, i.shoppers, staged_refunds=staged), rounding=None)
    return reconcile.control_totals(exact, staged)
