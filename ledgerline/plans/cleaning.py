"""Cleaning raw order records into ``orders_clean``.

A record is valid when its status is exactly ``paid`` and its basket still holds
a valid line.  Per order id one record wins, by one of three duplicate rules:

* ``first_valid`` (default): the first valid record in record order.
* ``first_seen``: the first record in record order decides; it must be valid.
* ``merge_lines``: valid copies sharing customer, channel and timestamp text add
  their baskets together; the group holding the earliest valid record wins.

The winner then needs an active customer row, which gives its city.  Basket
totals are computed inside each record before the shuffle, so the baskets
themselves never travel.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions import TOTAL_TYPE, parse_local_timestamp
from ledgerline.operators.customers import join_active_customers
from ledgerline.operators.dedup import keep_first
from ledgerline.operators.orders import PAID, with_measures
from ledgerline.operators.summary import with_refund_days
from ledgerline.sources.schemas import ORDERS_CLEAN, RECORD_ORDER

log = logging.getLogger(__name__)

DEDUP_MODES = ("first_valid", "first_seen", "merge_lines")


@dataclass
class CleaningStages:
    """Row counts observed while a cleaning job runs, read after its action:
    raw, paid and valid records, orders after deduplication, orders after the
    customer lookup."""

    records: Observation = field(default_factory=lambda: Observation("orders_clean_records"))
    deduplicated: Observation = field(default_factory=lambda: Observation("orders_clean_deduplicated"))
    joined: Observation = field(default_factory=lambda: Observation("orders_clean_joined"))

    def counts(self) -> dict[str, int]:
        out: dict[str, int] = {}
        for obs in (self.records, self.deduplicated, self.joined):
            try:
                out.update(obs.get)
            except Py4JJavaError:
                # Spark dropped the stage from the plan, as no row could reach it
                out[obs._name] = 0
        return out

_RECORD_COLS = [
    "order_id",
    "customer_id",
    "channel",
    "created_at",
    "payment_status",
    "items_sold",
    "total_amount",
    "source_file",
    "source_pos",
    "valid",
]


def winning_records(records: DataFrame, dedup: str = "first_valid", stages: CleaningStages | None = None) -> DataFrame:
    """One valid record per order id under the duplicate rule, before the
    customer lookup.  Columns: order_id, customer_id, channel, created_at (text),
    payment_status, items_sold, total_amount."""
    if dedup not in DEDUP_MODES:
        raise ValueError(f"unknown dedup rule {dedup!r}; use one of {DEDUP_MODES}")
    m = with_measures(records).select(*_RECORD_COLS, "paid")
    if stages is not None:
        m = m.observe(
            stages.records,
            F.count(F.lit(1)).alias("orders_raw"),
            F.count_if(F.col("paid")).alias("orders_paid"),
            F.count_if(F.col("valid")).alias("orders_with_valid_item"),
        )
    m = m.drop("paid")
    if dedup == "first_valid":
        winners = keep_first(m.where(F.col("valid")), ["order_id"], RECORD_ORDER)
    elif dedup == "first_seen":
        winners = keep_first(m, ["order_id"], RECORD_ORDER).where(F.col("valid"))
    else:
        groups = (
            m.where(F.col("valid"))
            .groupBy("order_id", "customer_id", "channel", "created_at")
            .agg(
                F.sum("items_sold").alias("items_sold"),
                F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
                F.min(F.struct(*RECORD_ORDER)).alias("_first"),
            )
            .withColumn("payment_status", F.lit(PAID))
        )
        winners = keep_first(groups, ["order_id"], ["_first"])
    winners = winners.select(
        "order_id", "customer_id", "channel", "created_at", "payment_status", "items_sold", "total_amount"
    )
    if stages is not None:
        winners = winners.observe(stages.deduplicated, F.count(F.lit(1)).alias("orders_deduplicated"))
    return winners


def winning_records_by_rule(records: DataFrame) -> DataFrame:
    """The winners of the first-valid rule, from one pass; ``first_seen`` tells which of them
    win under the first-seen rule too.

    That rule picks no other records, as an order's first record, if valid, is also its first
    valid one.  So one aggregation per order id, combined on the map side, carries each winner
    once, and beside it only the position of an invalid record, which few orders have."""
    payload = ["customer_id", "channel", "created_at", "items_sold", "total_amount"]
    m = with_measures(records).select(*_RECORD_COLS)
    per_order = m.groupBy("order_id").agg(
        F.min(F.when(F.col("valid"), F.struct(*RECORD_ORDER, *payload))).alias("winner"),
        F.min(F.when(~F.col("valid"), F.struct(*RECORD_ORDER))).alias("invalid"),
    )
    position = F.struct(*[F.col(f"winner.{c}").alias(c) for c in RECORD_ORDER])
    return per_order.where(F.col("winner").isNotNull()).select(
        "order_id",
        *[F.col(f"winner.{c}").alias(c) for c in payload],
        F.lit(PAID).alias("payment_status"),
        (F.col("invalid").isNull() | (position < F.col("invalid"))).alias("first_seen"),
    )


def clean_orders_by_rule(records: DataFrame, shoppers: DataFrame, staged_refunds: DataFrame) -> DataFrame:
    """``orders_clean`` under the first-valid and first-seen rules at once: the orders of the
    former, with ``first_seen`` true for those of the latter, and their ``refund_days``."""
    clean = join_active_customers(with_refund_days(winning_records_by_rule(records), staged_refunds), shoppers)
    return clean.select(
        "first_seen",
        "refund_days",
        "order_id",
        "customer_id",
        "city",
        "channel",
        F.col("items_sold").cast("bigint").alias("items_sold"),
        parse_local_timestamp(F.col("created_at")).alias("created_at"),
        "payment_status",
        F.col("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
    )


def clean_orders(
    records: DataFrame,
    shoppers: DataFrame,
    dedup: str = "first_valid",
    stages: CleaningStages | None = None,
    staged_refunds: DataFrame | None = None,
) -> DataFrame:
    """``orders_clean``: one row per valid paid order of an active customer.

    With ``staged_refunds``, each order has its ``refund_days`` too.  They are joined while the
    orders are still grouped by order id, which saves a shuffle of all orders."""
    winners = winning_records(records, dedup, stages)
    extra = []
    if staged_refunds is not None:
        winners, extra = with_refund_days(winners, staged_refunds), ["refund_days"]
    clean = join_active_customers(winners, shoppers)
    out = clean.select(
        "order_id",
        "customer_id",
        "city",
        "channel",
        F.col("items_sold").cast("bigint").alias("items_sold"),
        parse_local_timestamp(F.col("created_at")).alias("created_at"),
        "payment_status",
        F.col("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
        *extra,
    )
    out = out.select(*[f.name for f in ORDERS_CLEAN.fields], *extra)
    if stages is not None:
        out = out.observe(stages.joined, F.count(F.lit(1)).alias("orders_joined"))
    return out
