"""Repeatable choice of one record per order id.

Record order is the file name, then the position in the file's array; it is a
total order, so the first copy of an order is the same on every run, whatever
the partitioning.  ``keep_first`` is a ``row_number() == 1`` window: Spark plans
it with a partial group limit before the shuffle, so each map task forwards at
most one row per key and a key with very many copies cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.orders import with_measures
from ledgerline.sources.schemas import RECORD_ORDER


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by`` (ties broken arbitrarily,
    so give a total order when the choice must be repeatable)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_first_valid(records: DataFrame) -> DataFrame:
    """Per order id: the first record that is paid with a valid item, with the
    number of valid records and of all copies.  No customer check is made."""
    m = with_measures(records)
    first_valid = F.min(F.when(F.col("valid"), F.struct(*RECORD_ORDER)))
    return (
        m.groupBy("order_id")
        .agg(
            first_valid.alias("_first"),
            F.count_if(F.col("valid")).alias("valid_records"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("_first").isNotNull())
        .select("order_id", "_first.source_file", "_first.source_pos", "valid_records", "copies")
    )


def dedup_first_seen(records: DataFrame) -> DataFrame:
    """Per order id: its first record in delivery order before any filter,
    whether that record is valid, and the number of copies."""
    m = with_measures(records)
    first = F.min(F.struct(*RECORD_ORDER, F.col("valid")))
    return (
        m.groupBy("order_id")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("order_id", "_first.source_file", "_first.source_pos", "_first.valid", "copies")
    )
