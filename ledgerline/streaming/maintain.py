"""Continuous maintenance with Structured Streaming.

Order files (and refund files) landing in a folder are read as file streams.
Each micro-batch is merged with ``foreachBatch`` into the same append-only
winners log as the incremental job (:mod:`ledgerline.plans.incremental`),
using the micro-batch id as the batch number.  Nothing is dropped for being
late: an earlier copy of an order replaces a later winner whenever it lands.

Exactly-once results come from two mechanisms: the streaming checkpoint
records which files each micro-batch read, and every write of a micro-batch
overwrites its own ``batch=N`` partition, so a micro-batch replayed after a
failure rewrites the same rows instead of adding them twice.

The stream numbers log partitions with its own micro-batch ids, so its state
is compacted (:func:`ledgerline.plans.incremental.compact_winners`) only while
the stream is stopped.

The summary stream unions the order and refund streams into one envelope
stream, so one checkpoint orders both.  After merging a micro-batch it
restates only the dates the batch touched, deduplicating only the orders that
can change them: the dates of new winners and of the
winners they replaced, the dates of the new refunds, and the dates of every
refund of an order whose winner changed (its city, channel or cleanliness may
have changed).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import business_date, parse_local_timestamp
from ledgerline.operators.refunds import stage_refunds
from ledgerline.operators.summary import summarize
from ledgerline.plans.incremental import BATCH, append_batch, logged_winners, merge_batch, orders_clean_from_state
from ledgerline.plans.layout import OutputArea
from ledgerline.plans.publish import publish
from ledgerline.sources import fs
from ledgerline.sources.schemas import ORDER_RECORDS, REFUND_LINES, STAGED_REFUNDS
from ledgerline.sources.sinks import replace_partitions

log = logging.getLogger(__name__)

REFUNDS_LOG = T.StructType(list(STAGED_REFUNDS.fields) + [T.StructField(BATCH, T.LongType())])


def stream_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), or
    ``fallback`` when the session names none."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (root or fallback).rstrip("/")


def _file_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def start_orders_clean_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the winners log of ``orders_clean`` from the order
    files landing in ``landing_dir``.  Read the table with
    :func:`ledgerline.plans.incremental.orders_clean_from_state`."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, state_dir, batch_id)

    writer = (
        _file_stream(spark, landing_dir, ORDER_RECORDS, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"orders_clean_{abs(hash(state_dir))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_refunds_log(spark: SparkSession, path: str) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], REFUNDS_LOG)
    return spark.read.schema(REFUNDS_LOG).parquet(path)


def _date_of(text_col: str):
    return business_date(parse_local_timestamp(F.col(text_col)))


def restate_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    shoppers: DataFrame,
    area: OutputArea,
) -> list:
    """Merge one envelope micro-batch and restate the dates it touched;
    returns those dates."""
    state = area.state("orders_clean")
    refunds_path = area.state("refunds")
    orders = batch.where(F.col("kind") == "order").select("order.*")
    refunds = batch.where(F.col("kind") == "refund").select("refund.*")
    changed = merge_batch(spark, orders, state, batch_id)
    replace_partitions(
        stage_refunds(refunds).withColumn(BATCH, F.lit(batch_id).cast("bigint")), refunds_path, [BATCH]
    )
    logged = _read_refunds_log(spark, refunds_path)
    touched = (
        changed.select(_date_of("created_at").alias("date"))
        .unionByName(changed.select(_date_of("previous_created_at").alias("date")))
        .unionByName(logged.where(F.col(BATCH) == batch_id).select(business_date(F.col("created_at")).alias("date")))
        .unionByName(
            logged.join(changed.select("order_id"), "order_id", "left_semi").select(
                business_date(F.col("created_at")).alias("date")
            )
        )
        .where(F.col("date").isNotNull())
        .distinct()
    )
    days = sorted(r["date"] for r in touched.collect())
    if days:
        # Only two kinds of orders can change a touched day: orders with a logged
        # record dated that day, and orders of refunds dated that day.
        in_days = F.col("date").isin(days)
        refunds_in_days = logged.withColumn("date", business_date(F.col("created_at"))).where(in_days)
        needed = (
            logged_winners(spark, state)
            .select("order_id", _date_of("created_at").alias("date"))
            .where(in_days)
            .select("order_id")
            .unionByName(refunds_in_days.select("order_id"))
        )
        orders_clean = orders_clean_from_state(spark, state, shoppers, only=needed)
        staged = refunds_in_days.select(*[f.name for f in STAGED_REFUNDS.fields])
        publish(spark, summarize(orders_clean, staged), area, days)
    log.info("micro-batch %d restated %d day(s)", batch_id, len(days))
    return days


def start_daily_city_sales_stream(
    spark: SparkSession,
    order_landing_dir: str,
    refund_landing_dir: str,
    shoppers: DataFrame,
    area: OutputArea,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the published daily summary of ``area`` current while
    order and refund files land."""
    order_type = T.StructType(ORDER_RECORDS.fields)
    refund_type = T.StructType(REFUND_LINES.fields)
    orders = _file_stream(spark, order_landing_dir, ORDER_RECORDS, max_files_per_trigger).select(
        F.lit("order").alias("kind"),
        F.struct(*[F.col(f.name) for f in ORDER_RECORDS.fields]).alias("order"),
        F.lit(None).cast(refund_type).alias("refund"),
    )
    refunds = _file_stream(spark, refund_landing_dir, REFUND_LINES, max_files_per_trigger).select(
        F.lit("refund").alias("kind"),
        F.lit(None).cast(order_type).alias("order"),
        F.struct(*[F.col(f.name) for f in REFUND_LINES.fields]).alias("refund"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        restate_batch(batch.sparkSession, batch, batch_id, shoppers, area)

    writer = (
        orders.unionByName(refunds)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"daily_city_sales_{abs(hash(area.root))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
