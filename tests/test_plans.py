"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pyspark.sql import functions as F

from ledgerline.operators.audit import duplicate_order_report
from ledgerline.operators.customers import join_active_customers
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import summarize
from ledgerline.plans import reconcile
from ledgerline.plans.cleaning import clean_orders, clean_orders_by_rule, winning_records_by_rule
from ledgerline.plans.daily import summary_from_inputs
from ledgerline.sources.tables import load_inputs


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def node_inputs(plan: str, node: str) -> list[str]:
    """The input column lists of every node of one kind in a formatted plan."""
    return re.findall(rf"\(\d+\) {node}\b[^\n]*\nInput \[\d+\]: \[([^\]]*)\]", plan)


@pytest.fixture(scope="module")
def many_files(spark, data_dir, tmp_path_factory):
    """The smallest tables rewritten as several files each, as a large input
    arrives (so the scan alone yields enough partitions)."""
    folder = str(tmp_path_factory.mktemp("many_files"))
    for name in ("shoppers", "order_records", "refund_lines"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(8).write.parquet(f"{folder}/{name}.parquet")
    return load_inputs(spark, folder)


def test_no_basket_crosses_an_exchange(many_files):
    i = many_files
    plan = formatted_plan(summarize(clean_orders(i.order_records, i.shoppers), stage_refunds(i.refund_lines)))
    exchanges = node_inputs(plan, "Exchange")
    assert exchanges, plan
    for columns in exchanges:
        assert not re.search(r"\bitems#", columns), columns


def test_copies_of_an_order_are_shuffled_once(many_files):
    exchanges = node_inputs(formatted_plan(duplicate_order_report(many_files.order_records)), "Exchange")
    assert len(exchanges) == 1, exchanges


def test_first_copy_is_limited_before_the_shuffle(many_files):
    plan = formatted_plan(clean_orders(many_files.order_records, many_files.shoppers))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_customer_columns_are_pruned_at_the_scan(many_files):
    plan = formatted_plan(clean_orders(many_files.order_records, many_files.shoppers))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    shopper_scan = [s for s in schemas if "is_active" in s]
    assert shopper_scan and all("email" not in s and "first_name" not in s for s in shopper_scan)


def test_joins_carry_no_broadcast_hint(many_files):
    i = many_files
    df = summarize(clean_orders(i.order_records, i.shoppers), stage_refunds(i.refund_lines))
    analyzed = df._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in analyzed.lower()


def test_summary_scans_each_input_once(many_files):
    i = many_files
    plan = formatted_plan(summarize(clean_orders(i.order_records, i.shoppers), stage_refunds(i.refund_lines)))
    for name in ("order_records", "refund_lines", "shoppers"):
        assert plan.count(f"{name}.parquet]") == 1, name


def test_given_tables_are_read_without_a_shuffle(spark, data_dir):
    from ledgerline.sources.tables import read_table

    plan = read_table(spark, f"{data_dir}/sf0.001", "order_records")._jdf.queryExecution().toString()
    assert "Exchange" not in plan


def test_folders_of_one_name_keep_apart(spark):
    from ledgerline.plans.layout import output_area

    assert output_area(spark, "/a/retail").root != output_area(spark, "/b/retail").root
    assert output_area(spark, "/a/retail").root == output_area(spark, "/a/retail/").root


def test_orders_of_a_busy_customer_are_split_in_the_lookup_join(spark):
    # made-up orders, nearly all of one customer, and a lookup that may not be broadcast
    orders = spark.range(200_000, numPartitions=8).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 50 > 0, "busy").otherwise(F.concat(F.lit("C"), "id")).alias("customer_id"),
    )
    shoppers = orders.select("customer_id", F.lit("Paris").alias("city"), F.lit(True).alias("is_active")).distinct()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = join_active_customers(orders, shoppers)
        assert len(joined.collect()) == 200_000
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_each_winner_is_shuffled_once_for_both_duplicate_rules(many_files):
    plan = formatted_plan(winning_records_by_rule(many_files.order_records))
    (columns,) = node_inputs(plan, "Exchange")
    assert columns.count("#") == 3, columns  # the order id, its winner and an invalid record's position


@pytest.mark.parametrize("compare", [reconcile.parity_by_day, reconcile.diff_columns, reconcile.diff_keys])
def test_a_comparison_reads_only_stored_summaries(spark, data_dir, compare):
    plan = formatted_plan(compare(spark, f"{data_dir}/sf0.001"))
    assert "summary_by_rule" in plan and "order_records" not in plan


def exchanges_by_order(spark, build) -> int:
    """Shuffles by order id alone in the plan of a job whose tables are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return len(re.findall(r"Arguments: hashpartitioning\(order_id#\d+, \d+\)", formatted_plan(build())))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_refunds_meet_the_orders_of_both_rules_without_another_shuffle(spark, many_files):
    i = many_files
    orders = lambda: clean_orders_by_rule(i.order_records, i.shoppers, stage_refunds(i.refund_lines))
    assert exchanges_by_order(spark, orders) == 2  # one of the orders and one of the refunds


def test_the_status_of_winners_is_not_shuffled(many_files):
    plan = formatted_plan(winning_records_by_rule(many_files.order_records))
    aggregates = re.findall(r"Functions \[\d+\]: \[partial_min([^\n]*)", plan)
    assert aggregates and all("payment_status, payment_status" not in a for a in aggregates), aggregates


def test_refunds_meet_the_orders_of_a_summary_without_another_shuffle(spark, data_dir):
    assert exchanges_by_order(spark, lambda: summary_from_inputs(spark, f"{data_dir}/sf0.001")) == 2
