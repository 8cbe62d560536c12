"""Writers: stored tables, per-day partitions and per-day summary CSV files."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import day_key
from ledgerline.functions.timestamps import SUMMARY_FILE_PREFIX, SUMMARY_FILE_SUFFIX
from ledgerline.sources import fs

log = logging.getLogger(__name__)

# CSV layout of the published per-day summary files.
SUMMARY_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    A partitioned table is rebalanced on its partition columns first: adaptive
    execution then gives each partition value few, well-sized files, splitting a
    very large value over several tasks instead of funnelling it into one.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    if sort_by:
        df = df.repartition(*partition_by).sortWithinPartitions(*partition_by, *sort_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format("parquet")
        .save(path)
    )


def summary_file(out_dir: str, day: dt.date) -> str:
    return f"{out_dir.rstrip('/')}/{SUMMARY_FILE_PREFIX}{day:%Y%m%d}{SUMMARY_FILE_SUFFIX}"


def publish_daily_csv(spark: SparkSession, summary: DataFrame, out_dir: str) -> list[str]:
    """Write one ``daily_summary_YYYYMMDD.csv`` per date of ``summary``.

    Spark writes the rows partitioned by day into a scratch folder of this run,
    each day in one task sorted by city then channel; each day's single part file
    is then moved to its final name, replacing an earlier file of that date.
    Returns the published file paths.
    """
    fs.make_dirs(spark, out_dir)
    scratch = fs.new_scratch(spark, out_dir, "_publishing")
    try:
        (
            summary.withColumn("_day", day_key(F.col("date")))
            .repartition("_day")
            .sortWithinPartitions("_day", "city", "channel")
            .write.options(**SUMMARY_CSV_OPTIONS)
            .partitionBy("_day")
            .csv(scratch)
        )
        parts: dict[str, list[str]] = {}
        for path in fs.list_files(spark, scratch):
            folder, name = path.rsplit("/", 2)[-2:]
            if folder.startswith("_day=") and name.startswith("part-"):
                parts.setdefault(folder.split("=", 1)[1], []).append(path)
        moves = []
        for key, files in sorted(parts.items()):
            if len(files) != 1:
                raise RuntimeError(f"expected one part file for day {key}, found {len(files)}")
            moves.append((files[0], f"{out_dir.rstrip('/')}/{SUMMARY_FILE_PREFIX}{key}{SUMMARY_FILE_SUFFIX}"))
        fs.replace_files(spark, moves)
        published = [dst for _, dst in moves]
        log.info("published %d daily summary files to %s", len(published), out_dir)
        return published
    finally:
        fs.remove_scratch(spark, scratch)


def unpublish_days(spark: SparkSession, out_dir: str, days: Iterable[dt.date]) -> list[str]:
    """Remove the published files of days that no longer have summary rows."""
    removed = []
    for day in days:
        path = summary_file(out_dir, day)
        if fs.remove_file(spark, path):
            removed.append(path)
    return removed


def read_published_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Lines of published files: ``file_name``, ``line_no`` (from 1), ``line``."""
    if not files:
        return spark.createDataFrame([], "file_name string, line_no int, line string")
    whole = spark.read.text(list(files), wholetext=True)
    return (
        whole.select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))
        .select("file_name", F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line"))
        .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )
