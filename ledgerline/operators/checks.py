"""Declared table constraints as checks that return the violating rows.

Primary keys, required columns, allowed values and foreign keys are checked on
the cluster by grouping and joining by key; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amount2, business_date, is_close, parse_local_timestamp
from ledgerline.operators.dedup import keep_first
from ledgerline.operators.orders import PAID, with_measures
from ledgerline.sources.schemas import RECORD_ORDER, SUMMARY_KEY, SUMMARY_MEASURES


def all_rows_equal(columns: Sequence[str]) -> Column:
    """Aggregate: true when every row of the group is equal in ``columns``,
    nulls equal to nulls (the smallest and largest row coincide)."""
    row = F.struct(*columns)
    return F.min(row).eqNullSafe(F.max(row))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def rules_broken(df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]) -> DataFrame:
    """One row per (key, rule) whose condition holds on some row, distinct."""
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return df.select(*keys, F.explode(names).alias("rule")).distinct()


def check_unique_customers(shoppers: DataFrame) -> DataFrame:
    """Customer ids with two or more rows: how many, how many active, how many
    distinct cities, and whether the rows are verbatim copies."""
    return (
        shoppers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active_rows"),
            F.count_distinct("city").alias("cities"),
            all_rows_equal(shoppers.columns).alias("verbatim"),
        )
        .where(F.col("rows") > 1)
    )


def check_unique_refunds(refund_lines: DataFrame) -> DataFrame:
    """Refund ids issued more than once, with their distinct rounded amounts and
    whether the rows are verbatim copies."""
    return (
        refund_lines.groupBy("refund_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(amount2(F.col("amount"))).alias("amounts"),
            all_rows_equal(refund_lines.columns).alias("verbatim"),
        )
        .where(F.col("rows") > 1)
    )


def check_orders_clean_constraints(orders_clean: DataFrame) -> DataFrame:
    """Broken constraints of ``orders_clean``: key, required columns, status."""
    dup = check_unique(orders_clean, ["order_id"]).select("order_id", F.lit("duplicate_order_id").alias("rule"))
    rules = {
        "null_customer_id": F.col("customer_id").isNull(),
        "null_channel": F.col("channel").isNull(),
        "null_items_sold": F.col("items_sold").isNull(),
        "null_payment_status": F.col("payment_status").isNull(),
        "status_not_paid": F.col("payment_status").isNotNull() & (F.col("payment_status") != F.lit(PAID)),
    }
    return dup.unionByName(rules_broken(orders_clean, ["order_id"], rules)).distinct()


def check_refund_constraints(refund_lines: DataFrame) -> DataFrame:
    """Broken constraints of the refund file: unique id, required order,
    amount and a parsable timestamp."""
    dup = check_unique(refund_lines, ["refund_id"]).select(
        "refund_id", F.lit("duplicate_refund_id").alias("rule")
    )
    rules = {
        "null_order_id": F.col("order_id").isNull(),
        "null_amount": amount2(F.col("amount")).isNull(),
        "null_created_at": parse_local_timestamp(F.col("created_at")).isNull(),
    }
    return dup.unionByName(rules_broken(refund_lines, ["refund_id"], rules)).distinct()


def check_summary_constraints(summary: DataFrame) -> DataFrame:
    """Broken constraints of a published summary: unique key, required date,
    channel and measures.  Empty on correct output.

    One grouping by the key (nulls equal) yields every rule, so the summary is
    consumed once."""
    any_null_measure = F.lit(False)
    for m in SUMMARY_MEASURES:
        any_null_measure = any_null_measure | F.col(m).isNull()
    per_key = summary.groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(any_null_measure).alias("_null_measure")
    )
    rules = {
        "duplicate_key": F.col("_rows") > 1,
        "null_date": F.col("date").isNull(),
        "null_channel": F.col("channel").isNull(),
        "null_measure": F.col("_null_measure"),
    }
    return rules_broken(per_key, SUMMARY_KEY, rules)


def count_nulls(df: DataFrame, table_name: str, required: Sequence[str] = ()) -> DataFrame:
    """One row per top-level column: table rows, null count, required flag.

    One aggregation pass over the table; empty strings and arrays are not null.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("nulls"),
            F.lit(c in required).alias("required"),
        )
        for i, c in enumerate(df.columns)
    ]
    return (
        df.agg(*aggs)
        .select(F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
        .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "required")
    )


def refund_orphans(staged: DataFrame, orders_clean: DataFrame, order_records: DataFrame) -> DataFrame:
    """Refunds whose order has no clean row, with whether the order exists."""
    known = order_records.select("order_id").distinct().withColumn("known_order", F.lit(True))
    return (
        staged.join(orders_clean.select("order_id"), "order_id", "left_anti")
        .join(known, "order_id", "left")
        .select("refund_id", "order_id", "amount", F.coalesce(F.col("known_order"), F.lit(False)).alias("known_order"))
    )


def order_customer_orphans(records: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Winning records (first valid per order) dropped by the customer lookup,
    with the reason: null, unknown or inactive customer."""
    winners = keep_first(with_measures(records).where(F.col("valid")), ["order_id"], RECORD_ORDER)
    status = shoppers.groupBy("customer_id").agg(
        F.max(F.coalesce(F.col("is_active"), F.lit(False))).alias("any_active")
    )
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("any_active").isNull(), F.lit("unknown_customer"))
        .when(~F.col("any_active"), F.lit("inactive_customer"))
    )
    return (
        winners.select("order_id", "customer_id", "total_amount")
        .join(status, "customer_id", "left")
        .select("order_id", "customer_id", reason.alias("reason"), "total_amount")
        .where(F.col("reason").isNotNull())
    )


def summary_invariant_violations(summary: DataFrame) -> DataFrame:
    """Summary rows breaking its arithmetic laws; empty on correct output."""
    rules = {
        "net_mismatch": ~is_close(F.col("net_revenue_eur"), F.col("gross_revenue_eur") + F.col("refunds_eur")),
        "customers_exceed_orders": F.col("unique_customers") > F.col("orders_count"),
        "no_orders": F.col("orders_count") < 1,
        "refund_positive": F.col("refunds_eur") > 0,
    }
    names = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    )
    return summary.select(*SUMMARY_KEY, F.explode(names).alias("rule"))


def lost_refunds(
    staged: DataFrame, orders_clean: DataFrame, order_records: DataFrame, summary: DataFrame
) -> DataFrame:
    """Refunds that add nothing to the summary, with the first reason that applies."""
    known = order_records.select("order_id").distinct().withColumn("_known", F.lit(True))
    clean = orders_clean.select("order_id", "city", "channel").withColumn("_clean", F.lit(True))
    groups = summary.select(*SUMMARY_KEY).withColumn("_sold", F.lit(True))
    refunds = staged.select(
        "refund_id", "order_id", "amount", business_date(F.col("created_at")).alias("date")
    )
    joined = (
        refunds.join(known, "order_id", "left")
        .join(clean, "order_id", "left")
        .join(groups, SUMMARY_KEY, "left")
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_order"))
        .when(F.col("_clean").isNull(), F.lit("order_not_clean"))
        .when(F.col("date").isNull(), F.lit("no_date"))
        .when(F.col("city").isNull() | F.col("channel").isNull(), F.lit("null_group_key"))
        .when(F.col("_sold").isNull(), F.lit("no_sale_that_day"))
    )
    return joined.select("refund_id", "order_id", "amount", "date", reason.alias("lost_reason")).where(
        F.col("lost_reason").isNotNull()
    )


__all__ = [
    "all_rows_equal",
    "check_orders_clean_constraints",
    "check_refund_constraints",
    "check_summary_constraints",
    "check_unique",
    "check_unique_customers",
    "check_unique_refunds",
    "count_nulls",
    "lost_refunds",
    "order_customer_orphans",
    "refund_orphans",
    "rules_broken",
    "summary_invariant_violations",
]
