"""The cleaning, deduplication and summary rules on a hand-built fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audit, checks
from ledgerline.operators.customers import customer_lookup
from ledgerline.operators.orders import rejected_items
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import summarize
from ledgerline.plans.cleaning import clean_orders
from tests.conftest import multiset
from tests.fixture import EXPECTED_SUMMARY, fixture_inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return fixture_inputs(spark)


def summary_rows(inputs, **rules):
    dedup = rules.pop("dedup", "first_valid")
    orders = clean_orders(inputs.order_records, inputs.shoppers, dedup)
    return multiset(tuple(r) for r in summarize(orders, stage_refunds(inputs.refund_lines), **rules).collect())


def test_default_summary(inputs):
    assert summary_rows(inputs) == multiset(EXPECTED_SUMMARY)


def test_first_seen_loses_the_order_whose_first_copy_is_unpaid(inputs):
    assert summary_rows(inputs, dedup="first_seen") == multiset(EXPECTED_SUMMARY[:2])


def test_merge_lines_adds_valid_copies(inputs):
    first = ("2025-03-01", "Paris", "web", 2, 1, 7, "55", "-6.5", "48.5")
    assert summary_rows(inputs, dedup="merge_lines") == multiset([first] + EXPECTED_SUMMARY[1:])


def test_keep_null_keys_adds_the_null_city_group_without_refunds(inputs):
    extra = ("2025-03-01", None, "web", 1, 1, 1, "3", "0", "3")
    assert summary_rows(inputs, null_keys="keep") == multiset(EXPECTED_SUMMARY + [extra])


def test_orders_clean_rows(inputs):
    rows = {r["order_id"]: r for r in clean_orders(inputs.order_records, inputs.shoppers).collect()}
    assert sorted(rows) == ["O1", "O2", "O3", "O6", "O9"]
    assert rows["O1"]["items_sold"] == 3 and str(rows["O1"]["total_amount"]) == "25.500000"
    assert rows["O2"]["items_sold"] == 1 and str(rows["O2"]["total_amount"]) == "4.000000"
    assert str(rows["O9"]["total_amount"]) == "3.300000"
    assert rows["O6"]["city"] is None and rows["O3"]["channel"] == "app"


def test_customer_lookup_picks_smallest_active_city(inputs):
    got = {r["customer_id"]: r["city"] for r in customer_lookup(inputs.shoppers).collect()}
    assert got == {"C1": "Paris", "C2": "Paris", "C4": None, "C5": "Nice", "C6": "Brest"}


def test_stage_counts_and_rejected_items(inputs):
    orders = clean_orders(inputs.order_records, inputs.shoppers)
    rejected = rejected_items(inputs.order_records)
    counts = {
        r["stage"]: r["rows"]
        for r in audit.stage_counts(inputs.shoppers, inputs.order_records, inputs.refund_lines, orders).collect()
    }
    assert counts["orders_raw"] == 11
    assert counts["orders_paid"] == 10
    assert counts["orders_with_valid_item"] == 8
    assert counts["orders_deduplicated"] == 7
    assert counts["duplicates_removed"] == 1
    assert counts["orders_joined"] == 5
    assert counts["rejected_items"] == 3
    assert counts["customers_raw"] == 8 and counts["customers_active"] == 6 and counts["customer_ids_active"] == 5
    messages = [r["message"] for r in rejected.collect()]
    assert len(messages) == 3 and all("rejected" in m for m in messages)


def test_foreign_key_check_reports_excluded_and_unknown_orders(inputs):
    orders = clean_orders(inputs.order_records, inputs.shoppers)
    got = {
        (r["refund_id"], r["known_order"])
        for r in checks.refund_orphans(stage_refunds(inputs.refund_lines), orders, inputs.order_records).collect()
    }
    assert got == {("R4", True), ("R5", False)}


def test_lost_refunds_reasons(inputs):
    orders = clean_orders(inputs.order_records, inputs.shoppers)
    staged = stage_refunds(inputs.refund_lines)
    summary = summarize(orders, staged)
    got = {r["refund_id"]: r["lost_reason"] for r in checks.lost_refunds(staged, orders, inputs.order_records, summary).collect()}
    assert got == {"R3": "no_sale_that_day", "R4": "order_not_clean", "R5": "unknown_order", "R7": "null_group_key"}


def test_order_customer_orphans(inputs):
    got = {r["order_id"]: r["reason"] for r in checks.order_customer_orphans(inputs.order_records, inputs.shoppers).collect()}
    assert got == {"O4": "inactive_customer", "O7": "unknown_customer"}


def test_summary_survives_repartitioning(inputs, spark):
    shuffled = inputs.order_records.repartition(7, F.col("source_pos"))
    orders = clean_orders(shuffled, inputs.shoppers.repartition(3))
    got = multiset(tuple(r) for r in summarize(orders, stage_refunds(inputs.refund_lines.repartition(5))).collect())
    assert got == multiset(EXPECTED_SUMMARY)


def test_summary_constraints_report_planted_faults(spark):
    import datetime as dt
    from decimal import Decimal

    from ledgerline.sources.schemas import SUMMARY

    d, one = dt.date(2025, 3, 1), Decimal("1.00")
    # made-up summary rows with one fault each
    rows = [
        (d, "Paris", "web", 1, 1, 1, one, one, one),
        (d, "Paris", "web", 1, 1, 1, one, one, one),  # duplicate key
        (None, "Nice", "web", 1, 1, 1, one, one, one),  # null date
        (d, "Lyon", None, 1, 1, 1, one, one, one),  # null channel
        (d, "Brest", "app", 1, None, 1, one, one, one),  # null measure
        (d, None, "app", 1, 1, 1, one, one, one),  # null city breaks no rule
    ]
    got = {tuple(r) for r in checks.check_summary_constraints(spark.createDataFrame(rows, SUMMARY)).collect()}
    assert got == {
        (d, "Paris", "web", "duplicate_key"),
        (None, "Nice", "web", "null_date"),
        (d, "Lyon", None, "null_channel"),
        (d, "Brest", "app", "null_measure"),
    }
