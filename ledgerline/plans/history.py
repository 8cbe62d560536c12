"""How published figures change as order files land later or are sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import TOTAL_TYPE, parse_local_timestamp
from ledgerline.operators.customers import join_active_customers
from ledgerline.operators.dedup import keep_first
from ledgerline.operators.orders import with_measures
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import contributions, sum_up
from ledgerline.sources.schemas import RECORD_ORDER, SUMMARY_KEY
from ledgerline.sources.tables import load_inputs


def winners_over_time(records: DataFrame) -> DataFrame:
    """Every record that was an order's first valid one at some time.

    A record wins from the day it landed (``since``) until a record that comes before it in
    record order has landed (``until``, null for the present winner).
    """
    valid = with_measures(records).where("valid").withColumn("since", F.to_date("file_modified_at"))
    columns = ["order_id", "customer_id", "channel", "created_at", "items_sold", "total_amount", "since", *RECORD_ORDER]
    daily = keep_first(valid.select(*columns), ["order_id", "since"], RECORD_ORDER)
    order = Window.partitionBy("order_id").orderBy("since")
    place = F.struct(*RECORD_ORDER)
    before = F.min(place).over(order.rowsBetween(Window.unboundedPreceding, -1))
    winners = daily.withColumn("before", before).where(F.col("before").isNull() | (place < F.col("before")))
    return winners.withColumn("until", F.lead("since").over(order)).drop("before", *RECORD_ORDER)


def orders_clean_over_time(records: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The clean orders of all times, each with ``since`` and ``until``."""
    return join_active_customers(winners_over_time(records), shoppers).withColumns(
        {"created_at": parse_local_timestamp(F.col("created_at")), "total_amount": F.col("total_amount").cast(TOTAL_TYPE)}
    )


def first_and_final_summary(records: DataFrame, shoppers: DataFrame, staged_refunds: DataFrame) -> DataFrame:
    """Each day's summary as published on the next day beside its final state.

    A first publication sees the order records that had landed by then, and all customers
    and refunds.  All of them are built in one pass: a sale or refund of a day counts in the
    day's first publication if its order's record was the winner on the next day.
    """
    rows = contributions(orders_clean_over_time(records, shoppers), staged_refunds, ("since", "until"))
    next_day = F.date_add("date", 1)
    seen = (F.col("since") <= next_day) & (F.col("until").isNull() | (F.col("until") > next_day))
    states = F.array_compact(F.array(F.when(seen, "first"), F.when(F.col("until").isNull(), "final")))
    summary = sum_up(rows.withColumn("state", F.explode(states)), extra_keys=("state",))

    def of(state: str, column: str, kind: str):
        return F.coalesce(F.max(F.when(F.col("state") == state, F.col(column))), F.lit(0)).cast(kind)

    return summary.groupBy(*SUMMARY_KEY).agg(
        of("first", "orders_count", "bigint").alias("first_orders"),
        of("final", "orders_count", "bigint").alias("final_orders"),
        of("first", "net_revenue_eur", "decimal(18,2)").alias("first_net_eur"),
        of("final", "net_revenue_eur", "decimal(18,2)").alias("final_net_eur"),
    )


def first_published_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and repeated files changed each day's figures after their first publication."""
    inputs = load_inputs(spark, tables_dir, require=("shoppers", "order_records", "refund_lines"))
    return first_and_final_summary(inputs.order_records, inputs.shoppers, stage_refunds(inputs.refund_lines))
