"""Reconciliation of two summaries by key, on the cluster.

Sides are matched by a full outer join on the key (null-safe, so null keys
match each other); values are compared with an absolute and relative tolerance
or at two decimals.  Nothing is compared by row position.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import MONEY_TYPE, is_close, round_money
from ledgerline.sources.schemas import SUMMARY_KEY, SUMMARY_MEASURES

log = logging.getLogger(__name__)

MONEY_MEASURES = ["gross_revenue_eur", "refunds_eur", "net_revenue_eur"]


def diff_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = SUMMARY_KEY,
    measures: Sequence[str] = SUMMARY_MEASURES,
) -> DataFrame:
    """Every key of either side with ``presence`` (``both``, ``left_only``,
    ``right_only``) and each measure twice, suffixed ``_left`` and ``_right``."""
    l = left.select(*[F.col(k).alias(f"_lk_{k}") for k in keys], *[F.col(m).alias(f"{m}_left") for m in measures], F.lit(True).alias("_in_left"))
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[F.col(m).alias(f"{m}_right") for m in measures], F.lit(True).alias("_in_right"))
    cond = [F.col(f"_lk_{k}").eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    joined = l.join(r, cond, "full")
    presence = (
        F.when(F.col("_in_left").isNotNull() & F.col("_in_right").isNotNull(), F.lit("both"))
        .when(F.col("_in_left").isNotNull(), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    key_cols = [
        F.when(F.col("_in_left").isNotNull(), F.col(f"_lk_{k}")).otherwise(F.col(f"_rk_{k}")).alias(k) for k in keys
    ]
    values = [c for m in measures for c in (f"{m}_left", f"{m}_right")]
    return joined.select(*key_cols, presence.alias("presence"), *values)


def measures_off(diffed: DataFrame, measures: Sequence[str], rtol: float, atol: float):
    """Number of measures not close on a row of :func:`diff_keys`."""
    off = F.lit(0)
    for m in measures:
        a, b = F.col(f"{m}_left").cast("decimal(38,6)"), F.col(f"{m}_right").cast("decimal(38,6)")
        close = F.coalesce(is_close(a, b, rtol, atol), a.isNull() & b.isNull())
        off = off + F.when(close, 0).otherwise(1)
    return F.when(F.col("presence") == "both", off).otherwise(F.lit(len(measures))).cast("int")


def diff_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = SUMMARY_KEY,
    measures: Sequence[str] = SUMMARY_MEASURES,
    rtol: float = 0.0,
    atol: float = 0.01,
) -> DataFrame:
    """Keys on one side only, and keys on both sides with a measure outside
    ``|left - right| <= atol + rtol * |right|``, with how many measures are off."""
    d = diff_keys(left, right, keys, measures)
    return d.select(*keys, "presence", measures_off(d, measures, rtol, atol).alias("measures_off")).where(
        F.col("measures_off") > 0
    )


def diff_columns(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = SUMMARY_KEY,
    measures: Sequence[str] = SUMMARY_MEASURES,
) -> DataFrame:
    """Per key on both sides and measure, both values where they differ at two
    decimals (each rounded half-up)."""
    d = diff_keys(left, right, keys, measures).where(F.col("presence") == "both")
    out_type = "decimal(38,2)"
    entries = [
        F.struct(
            F.lit(m).alias("column_name"),
            round_money(F.col(f"{m}_left").cast("decimal(38,6)"), to=out_type).alias("left_value"),
            round_money(F.col(f"{m}_right").cast("decimal(38,6)"), to=out_type).alias("right_value"),
        )
        for m in measures
    ]
    return d.select(*keys, F.inline(F.array(*entries))).where(
        ~F.col("left_value").eqNullSafe(F.col("right_value"))
    )


def same_schema(left: DataFrame, right: DataFrame) -> bool:
    """Same column names, order and types on both sides."""
    return [(f.name, f.dataType) for f in left.schema.fields] == [(f.name, f.dataType) for f in right.schema.fields]


def parity_by_day(left: DataFrame, right: DataFrame, atol: float = 0.01) -> DataFrame:
    """Per business date: rows on each side, rows outside tolerance, schema
    equality and the verdict.  Columns are matched by name, so both sides may
    come from one plan."""
    schema_ok = same_schema(left, right)
    one = F.count(F.lit(1))
    counts_l = left.groupBy(F.col("date").alias("_date_l")).agg(one.alias("rows_left"))
    counts_r = right.groupBy(F.col("date").alias("_date_r")).agg(one.alias("rows_right"))
    off = diff_rows(left, right, atol=atol).groupBy(F.col("date").alias("_date_o")).agg(one.alias("rows_off"))
    days = counts_l.join(counts_r, F.col("_date_l").eqNullSafe(F.col("_date_r")), "full").select(
        F.coalesce(F.col("_date_l"), F.col("_date_r")).alias("date"),
        F.coalesce(F.col("rows_left"), F.lit(0)).cast("bigint").alias("rows_left"),
        F.coalesce(F.col("rows_right"), F.lit(0)).cast("bigint").alias("rows_right"),
    )
    out = days.join(off, F.col("date").eqNullSafe(F.col("_date_o")), "left").select(
        "date",
        "rows_left",
        "rows_right",
        F.coalesce(F.col("rows_off"), F.lit(0)).cast("bigint").alias("rows_off"),
        F.lit(schema_ok).alias("same_schema"),
    )
    verdict = (
        (F.col("rows_left") > 0)
        & (F.col("rows_right") > 0)
        & (F.col("rows_left") == F.col("rows_right"))
        & (F.col("rows_off") == 0)
        & F.col("same_schema")
    )
    return out.withColumn("verdict", verdict)


def control_totals(exact_summary: DataFrame, staged_refunds: DataFrame, rounding: str = "half_up") -> DataFrame:
    """Grand totals on the input side and on the summary side.

    ``exact_summary`` is the summary before rounding (``summarize(rounding=None)``).
    Its groups hold every clean order whose date, city and channel are known, so
    the input side's orders and gross are its sums; the input side's refunds are
    every refund line.  The summary side adds up the published, rounded values.
    The gap in refunds between the two rows is the refunds the summary lost.
    """
    out_type = "decimal(38,2)"
    zero = F.lit(0).cast("decimal(38,6)")
    totals = exact_summary.agg(
        F.sum("orders_count").alias("orders"),
        F.sum("gross_revenue_eur").alias("gross"),
        *[F.sum(round_money(F.col(m), rounding)).alias(f"_pub_{m}") for m in MONEY_MEASURES],
    )
    all_refunds = staged_refunds.agg(F.sum("amount").alias("refunds"))
    inputs = totals.select(
        F.lit("inputs").alias("side"), "orders", F.col("gross").alias("gross"), F.lit(None).cast("decimal(38,6)").alias("refunds")
    ).unionByName(
        all_refunds.select(
            F.lit("inputs").alias("side"),
            F.lit(None).cast("bigint").alias("orders"),
            F.lit(None).cast("decimal(38,6)").alias("gross"),
            F.col("refunds").cast("decimal(38,6)").alias("refunds"),
        )
    ).groupBy("side").agg(F.sum("orders").alias("orders"), F.sum("gross").alias("gross"), F.sum("refunds").alias("refunds"))
    gross, refunds = F.coalesce(F.col("gross"), zero), F.coalesce(F.col("refunds"), zero)
    inputs = inputs.select(
        "side",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        round_money(gross, rounding, out_type).alias("gross"),
        round_money(refunds, rounding, out_type).alias("refunds"),
        round_money(gross + refunds, rounding, out_type).alias("net"),
    )
    published = totals.select(
        F.lit("summary").alias("side"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        *[
            F.coalesce(F.col(f"_pub_{m}"), F.lit(0)).cast(out_type).alias(name)
            for m, name in zip(MONEY_MEASURES, ("gross", "refunds", "net"))
        ],
    )
    return inputs.unionByName(published)


def rounding_mode_diff(half_up: DataFrame, half_even: DataFrame) -> DataFrame:
    """Money cells where half-up and half-even rounding give different cents."""
    d = diff_keys(half_up, half_even, SUMMARY_KEY, MONEY_MEASURES).where(F.col("presence") == "both")
    entries = [
        F.struct(
            F.lit(m).alias("column_name"),
            F.col(f"{m}_left").cast(MONEY_TYPE).alias("half_up"),
            F.col(f"{m}_right").cast(MONEY_TYPE).alias("half_even"),
        )
        for m in MONEY_MEASURES
    ]
    return d.select(*SUMMARY_KEY, F.inline(F.array(*entries))).where(~F.col("half_up").eqNullSafe(F.col("half_even")))


def rounding_mode_diff_exact(exact: DataFrame) -> DataFrame:
    """Money cells of a summary of exact sums (``summarize(rounding=None)``)
    whose half-up and half-even roundings differ; one pass, no join."""
    entries = [
        F.struct(
            F.lit(m).alias("column_name"),
            round_money(F.col(m), "half_up").alias("half_up"),
            round_money(F.col(m), "half_even").alias("half_even"),
        )
        for m in MONEY_MEASURES
    ]
    return exact.select(*SUMMARY_KEY, F.inline(F.array(*entries))).where(F.col("half_up") != F.col("half_even"))
