"""Run monitoring: stage counts, per-file health, duplicates and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import business_date, day_key, file_date, parse_local_timestamp, summary_file_name
from ledgerline.operators.customers import customer_lookup
from ledgerline.operators.dedup import keep_first
from ledgerline.operators.orders import with_measures
from ledgerline.sources.schemas import RECORD_ORDER, SUMMARY_COLUMNS, SUMMARY_KEY


def _stage_rows(df: DataFrame, stages: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per stage into (stage, rows)."""
    entries = [F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows")) for s in stages]
    return df.select(F.inline(F.array(*entries)))


def stage_counts(
    shoppers: DataFrame,
    records: DataFrame,
    refund_lines: DataFrame,
    orders_clean: DataFrame,
) -> DataFrame:
    """Row counts at each cleaning stage and the duplicates removed.

    Each input is scanned by one global aggregation (the order records once for
    every record-level stage, rejected lines included, from the basket fold);
    the per-stage rows are built from those single-row results without a join.
    """
    cust = shoppers.agg(
        F.count(F.lit(1)).alias("customers_raw"),
        F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("customers_active"),
    )
    ids = customer_lookup(shoppers).agg(F.count(F.lit(1)).alias("customer_ids_active"))
    m = with_measures(records)
    ords = m.agg(
        F.count(F.lit(1)).alias("orders_raw"),
        F.count_if(F.col("paid")).alias("orders_paid"),
        F.count_if(F.col("valid")).alias("orders_with_valid_item"),
        F.count_distinct(F.when(F.col("valid"), F.col("order_id"))).alias("orders_deduplicated"),
        F.sum(F.when(F.col("paid"), F.col("rejected_items")).otherwise(0)).alias("rejected_items"),
    ).withColumn("duplicates_removed", F.col("orders_with_valid_item") - F.col("orders_deduplicated"))
    joined = orders_clean.agg(F.count(F.lit(1)).alias("orders_joined"))
    refunds = refund_lines.agg(F.count(F.lit(1)).alias("refunds_raw"))
    parts = [
        _stage_rows(cust, ["customers_raw", "customers_active"]),
        _stage_rows(ids, ["customer_ids_active"]),
        _stage_rows(
            ords,
            [
                "orders_raw",
                "orders_paid",
                "orders_with_valid_item",
                "orders_deduplicated",
                "duplicates_removed",
                "rejected_items",
            ],
        ),
        _stage_rows(joined, ["orders_joined"]),
        _stage_rows(refunds, ["refunds_raw"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_counts_by_file(records: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per delivered file: records, paid, valid, winners of their order id,
    clean winners and unparsed dates."""
    m = with_measures(records).withColumn(
        "_unparsed", parse_local_timestamp(F.col("created_at")).isNull()
    )
    per_file = m.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("paid")).alias("paid"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(F.col("_unparsed")).alias("unparsed_dates"),
    )
    winners = keep_first(
        m.where(F.col("valid")).select("order_id", "customer_id", *RECORD_ORDER), ["order_id"], RECORD_ORDER
    )
    lookup = customer_lookup(shoppers).select("customer_id", F.lit(True).alias("_active"))
    won = (
        winners.join(lookup, "customer_id", "left")
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("winners"), F.count_if(F.col("_active").isNotNull()).alias("clean"))
    )
    return per_file.join(won, "source_file", "left").select(
        "source_file",
        "records",
        "paid",
        "valid",
        F.coalesce(F.col("winners"), F.lit(0)).alias("winners"),
        F.coalesce(F.col("clean"), F.lit(0)).alias("clean"),
        "unparsed_dates",
    )


def duplicate_order_report(records: DataFrame) -> DataFrame:
    """Order ids delivered more than once: copies, files, paid and valid copies,
    whether all copies agree, and the first and last file.

    Files are collected and not counted with a distinct count, which would shuffle the
    copies' baskets a second time; an order has no more files than were delivered."""
    m = with_measures(records)
    content = F.struct("customer_id", "channel", "created_at", "payment_status", "items")
    return (
        m.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
            F.count_if(F.col("paid")).alias("paid_copies"),
            F.count_if(F.col("valid")).alias("valid_copies"),
            F.min(content).eqNullSafe(F.max(content)).alias("identical"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .where(F.col("copies") >= 2)
    )


def late_order_records(records: DataFrame) -> DataFrame:
    """Records delivered in a file dated after their own business date."""
    d = business_date(parse_local_timestamp(F.col("created_at")))
    return (
        records.select("source_file", "source_pos", "order_id", d.alias("date"), file_date(F.col("source_file")).alias("file_date"))
        .where(F.col("date") < F.col("file_date"))
        .withColumn("days_late", F.datediff("file_date", "date").cast("int"))
    )


def affected_days_by_file(records: DataFrame) -> DataFrame:
    """Per delivered file, the business dates its records touch."""
    m = with_measures(records).withColumn("date", business_date(parse_local_timestamp(F.col("created_at"))))
    return m.groupBy("source_file", "date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("paid")).alias("paid_records"),
        F.max("file_modified_at").alias("file_modified_at"),
    )


def summary_preview(summary: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` summary rows in key order, ranked from 1.

    The top-n is taken per partition before one merge, so only ``n`` rows ever
    meet in a single task.
    """
    top = summary.orderBy(*SUMMARY_KEY).limit(n)
    rank = F.row_number().over(Window.orderBy(*SUMMARY_KEY)).cast("int")
    return top.select(rank.alias("rank"), *SUMMARY_COLUMNS)


def summary_dates(summary: DataFrame) -> DataFrame:
    """Business dates of the summary with their file keys and row counts."""
    return (
        summary.groupBy("date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("date", day_key(F.col("date")).alias("day_key"), summary_file_name(F.col("date")).alias("file_name"), "rows")
    )
