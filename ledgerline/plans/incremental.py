"""Incremental maintenance of ``orders_clean`` from newly landed order files.

The stored state is an append-only log of winning records, partitioned by
batch number.  Merging a batch appends, per order id, the batch's first valid
record.  Because a winner is only ever replaced by an earlier record, the
current winner of an order is simply its earliest logged record, whatever the
order in which files arrive or how they are batched.  So a merge costs as much as
its own files, however many orders are stored.  The customer lookup is applied when
the table is read, so the city always comes from the current customer file.

A job that must know what a batch changed, such as one that restates the days of
these orders, merges with :func:`merge_batch`.  It compares the batch with the stored
winners and appends only the records that replace them.

Batches are idempotent: batch N compares at most against batches before N and
overwrites its own log partition, so a batch retried after a stop rewrites
exactly the same rows.  A second log records which files each batch merged;
a restart resumes with the files not recorded yet, and a file already merged
is skipped (merging it again would change nothing either).

Compaction keeps reads proportional to the number of orders: it stores the
winners of all batches but the latest as a snapshot, in a folder of its own that
no batch number can reach, and then moves a small base marker to the latest
batch, so later reads prune every older partition of the log.  The latest batch
stays in the log because a stream that stopped may run it again.  Nothing is
deleted, and a snapshot without its marker is never read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import TOTAL_TYPE, parse_local_timestamp
from ledgerline.operators.customers import join_active_customers
from ledgerline.operators.dedup import keep_first
from ledgerline.operators.orders import with_measures
from ledgerline.plans.layout import output_area
from ledgerline.sources import fs
from ledgerline.sources.schemas import ORDERS_CLEAN, RECORD_ORDER
from ledgerline.sources.sinks import replace_partitions
from ledgerline.sources.tables import load_inputs

log = logging.getLogger(__name__)

BATCH = "batch"

WINNERS_LOG = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("items_sold", T.LongType()),
        T.StructField("total_amount", TOTAL_TYPE),
        T.StructField(BATCH, T.LongType()),
    ]
)
_WINNER_COLS = [f.name for f in WINNERS_LOG.fields if f.name != BATCH]

MERGED_FILES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified_at", T.TimestampNTZType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def base_marker_path(state_dir: str) -> str:
    return f"{state_dir}/_base_batch"


def base_batch(spark: SparkSession, state_dir: str) -> int:
    """The first log partition that reads need (set by compaction)."""
    text = fs.read_text(spark, base_marker_path(state_dir))
    return int(text.strip()) if text else 0


def winners_path(state_dir: str) -> str:
    return f"{state_dir}/winners"


def merged_files_path(state_dir: str) -> str:
    return f"{state_dir}/merged_files"


def snapshots_path(state_dir: str) -> str:
    return f"{state_dir}/winners_snapshots"


def logged_winners(spark: SparkSession, state_dir: str) -> DataFrame:
    """The snapshot of the last compaction (as batch -1) and every winner logged
    from the base batch on (older partitions pruned)."""
    base = base_batch(spark, state_dir)
    logged = _read_log(spark, winners_path(state_dir), WINNERS_LOG).where(F.col(BATCH) >= base)
    if not base:
        return logged
    snapshot = _read_log(spark, snapshots_path(state_dir), WINNERS_LOG).where(F.col(BATCH) == base)
    return logged.unionByName(snapshot.withColumn(BATCH, F.lit(-1).cast("bigint")))


def current_winners(
    spark: SparkSession, state_dir: str, before: int | None = None, only: DataFrame | None = None
) -> DataFrame:
    """The earliest logged record of each order (of batches before ``before``;
    of the order ids in ``only`` when given)."""
    logged = logged_winners(spark, state_dir)
    if before is not None:
        logged = logged.where(F.col(BATCH) < before)
    if only is not None:
        logged = logged.join(only.select("order_id"), "order_id", "left_semi")
    return keep_first(logged, ["order_id"], RECORD_ORDER)


def batch_candidates(records: DataFrame) -> DataFrame:
    """The first valid record of each order id within a batch."""
    valid = with_measures(records).where(F.col("valid")).select(*_WINNER_COLS)
    return keep_first(valid, ["order_id"], RECORD_ORDER)


def _log_winners(winners: DataFrame, state_dir: str, batch_id: int) -> None:
    replace_partitions(winners.withColumn(BATCH, F.lit(batch_id).cast("bigint")), winners_path(state_dir), [BATCH])


def append_batch(records: DataFrame, state_dir: str, batch_id: int) -> None:
    """Merge one batch of order records into the winners log as batch ``batch_id``,
    without reading what earlier batches stored."""
    _log_winners(batch_candidates(records), state_dir, batch_id)


def merge_batch(spark: SparkSession, records: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """Merge one batch of order records into the winners log as batch
    ``batch_id``; returns the improved winners written by this batch, each with
    ``previous_created_at``, the timestamp text of the winner it replaced."""
    prior = current_winners(spark, state_dir, before=batch_id).select(
        "order_id",
        F.col("source_file").alias("_prior_file"),
        F.col("source_pos").alias("_prior_pos"),
        F.col("created_at").alias("previous_created_at"),
        F.lit(True).alias("_known"),
    )
    earlier = (F.col("source_file") < F.col("_prior_file")) | (
        (F.col("source_file") == F.col("_prior_file")) & (F.col("source_pos") < F.col("_prior_pos"))
    )
    improved = (
        batch_candidates(records)
        .join(prior, "order_id", "left")
        .where(F.col("_known").isNull() | earlier)
        .select(*_WINNER_COLS, "previous_created_at")
    )
    _log_winners(improved.drop("previous_created_at"), state_dir, batch_id)
    written = _read_log(spark, winners_path(state_dir), WINNERS_LOG).where(F.col(BATCH) == batch_id)
    return written.join(prior.select("order_id", "previous_created_at"), "order_id", "left")


def record_merged_files(spark: SparkSession, state_dir: str, batch_id: int, files: DataFrame) -> None:
    """Remember the files merged by a batch (after its winners are written)."""
    replace_partitions(
        files.select("source_file", "file_modified_at").withColumn(BATCH, F.lit(batch_id).cast("bigint")),
        merged_files_path(state_dir),
        [BATCH],
    )


def next_batch_id(spark: SparkSession, state_dir: str) -> int:
    """One more than the highest batch of either log, from the names of their
    partition folders (metadata only, no data is read)."""
    prefix = f"{BATCH}="
    tops = [
        int(name[len(prefix) :])
        for path in (merged_files_path(state_dir), winners_path(state_dir))
        for name in fs.list_names(spark, path)
        if name.startswith(prefix)
    ]
    return max(tops) + 1 if tops else 0


def compact_winners(spark: SparkSession, state_dir: str) -> int:
    """Store the winners before the latest batch as a snapshot and move the base
    marker to that batch; returns it.  Stop a stream before compacting its state."""
    latest = max(0, next_batch_id(spark, state_dir) - 1)
    if latest > base_batch(spark, state_dir):
        snapshot = current_winners(spark, state_dir, before=latest).withColumn(BATCH, F.lit(latest).cast("bigint"))
        replace_partitions(snapshot, snapshots_path(state_dir), [BATCH])
        fs.write_text(spark, base_marker_path(state_dir), str(latest))
        log.info("compacted the winners before batch %d", latest)
    return latest


def orders_clean_from_state(
    spark: SparkSession, state_dir: str, shoppers: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """``orders_clean`` as stored: current winners with the current customer
    lookup (restricted to the order ids in ``only`` when given)."""
    winners = current_winners(spark, state_dir, only=only)
    return join_active_customers(winners, shoppers).select(
        "order_id",
        "customer_id",
        "city",
        "channel",
        "items_sold",
        parse_local_timestamp(F.col("created_at")).alias("created_at"),
        "payment_status",
        F.col("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
    ).select(*[f.name for f in ORDERS_CLEAN.fields])


def pending_files(spark: SparkSession, records: DataFrame, state_dir: str) -> list[tuple[str, object]]:
    """Landed files not merged yet, in landing order (time, then name).

    Only the file list reaches the driver, never their records."""
    merged = _read_log(spark, merged_files_path(state_dir), MERGED_FILES).select("source_file")
    files = (
        records.groupBy("source_file")
        .agg(F.max("file_modified_at").alias("file_modified_at"))
        .join(merged, "source_file", "left_anti")
        .orderBy("file_modified_at", "source_file")
    )
    return [(r["source_file"], r["file_modified_at"]) for r in files.collect()]


def merge_pending(
    spark: SparkSession,
    records: DataFrame,
    state_dir: str,
    files_per_batch: int = 16,
) -> int:
    """Merge every landed file not merged yet, ``files_per_batch`` files per
    batch in landing order; returns the number of batches run.  Call
    :func:`compact_winners` from time to time to keep the log short."""
    todo = pending_files(spark, records, state_dir)
    batch_id = next_batch_id(spark, state_dir)
    runs = 0
    for start in range(0, len(todo), files_per_batch):
        chunk = todo[start : start + files_per_batch]
        names = [name for name, _ in chunk]
        batch = records.where(F.col("source_file").isin(names))
        append_batch(batch, state_dir, batch_id)
        record_merged_files(
            spark, state_dir, batch_id, spark.createDataFrame(chunk, "source_file string, file_modified_at timestamp_ntz")
        )
        log.info("merged batch %d: %d file(s)", batch_id, len(names))
        batch_id += 1
        runs += 1
    return runs


def incremental_orders_clean_upsert(
    spark: SparkSession, tables_dir: str, files_per_batch: int = 16
) -> DataFrame:
    """Merge the landed order files not merged yet into the stored
    ``orders_clean`` (restartable); returns the stored table afterwards."""
    inputs = load_inputs(spark, tables_dir, require=("shoppers", "order_records"))
    state = output_area(spark, tables_dir).state("orders_clean_upsert")
    merge_pending(spark, inputs.order_records, state, files_per_batch)
    return orders_clean_from_state(spark, state, inputs.shoppers)


__all__ = [
    "append_batch",
    "base_batch",
    "batch_candidates",
    "compact_winners",
    "current_winners",
    "incremental_orders_clean_upsert",
    "logged_winners",
    "merge_batch",
    "merge_pending",
    "orders_clean_from_state",
    "pending_files",
    "record_merged_files",
]
