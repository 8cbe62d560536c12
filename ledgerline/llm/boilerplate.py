"""Remove lines that many different sites share.

How many sites hold a line is estimated by HyperLogLog sketches, which merge while
they are shuffled.  Where an estimate is too near the threshold to decide, the sites
are counted exactly.

A text that was copied to many sites is no boilerplate.  Documents that consist
mostly of lines found at many sites are therefore put into families by the smallest
key among these lines, and a family counts as one site for each of its lines.  Copies
with a few changed lines still share that smallest key, or one of the next few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

MIN_SITES = 10

#: Sketches of 2**12 registers are off by 1.6 % on average; an estimate within this
#: share of the threshold is checked.
NEAR = 0.1

#: A document with more than this share of its text in lines of many sites may be a
#: copy.
COPIED_SHARE = 0.5

#: Up to so many shared lines are sent to every task, so that texts stay where they
#: are read; more are looked up by a join.
FEW_LINES = 10_000


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without blanks at the ends."""
    return F.xxhash64(F.trim(line))


def lines_of(docs: DataFrame) -> DataFrame:
    """``line, source, chars`` of each line, with the number (``row``) and length
    (``size``) of its document.  Blank lines and rows without a source are left out."""
    return (
        docs.where("source is not null and text is not null")
        .select(F.monotonically_increasing_id().alias("row"), "source", F.char_length("text").alias("size"), "text")
        .select("row", "source", "size", F.explode(F.split("text", "\n")).alias("text"))
        .where(F.trim("text") != "")
        .select(line_key(F.col("text")).alias("line"), "source", F.char_length("text").alias("chars"), "row", "size")
    )


def at_many_sites(lines: DataFrame, min_sites: int, scratch: Scratch, name: str) -> DataFrame:
    """The values of ``line`` with ``min_sites`` or more values of ``source``."""
    spread = scratch.store(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", 12)).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)),
        f"{name}-estimated",
    )
    clear = F.col("sites") > min_sites * (1 + NEAR)
    exact = (
        lines.join(spread.where(~clear), "line", "left_semi")
        .select("line", "source")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
    )
    return scratch.store(spread.where(clear).select("line").union(exact.select("line")), name)


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys (``line``) of the lines that occur in ``min_sites`` or more values of
    ``source``, where a family of copies counts once.  Blank lines and rows without a
    source don't count."""
    scratch = Scratch(docs.sparkSession, "boilerplate")
    lines = scratch.store(lines_of(docs), "all-lines")
    # a line has at least as many occurrences as sites, so most lines need no sketch
    often = lines.groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    lines = scratch.store(lines.join(scratch.store(often, "often"), "line"), "often-lines")
    scratch.drop("all-lines")
    # counting copies once only lowers the number of sites, so no other line can qualify
    lines = lines.join(at_many_sites(lines, min_sites, scratch, "spread"), "line")
    copied = (
        lines.groupBy("row")
        .agg(F.min("line").alias("family"), (F.sum("chars") / F.max("size")).alias("share"))
        .where(F.col("share") > COPIED_SHARE)
        .select("row", "family")
    )
    sites = (
        lines.join(copied, "row", "left")
        .groupBy("line", "family", F.when(F.col("family").isNull(), F.col("source")).alias("own"))
        .agg(F.min("source").alias("source"))
        .select("line", "source")
    )
    return at_many_sites(scratch.store(sites, "sites"), min_sites, scratch, "shared")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Each document without the lines that ``min_sites`` or more sites share.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns
    ``doc_id, text, n_lines, n_removed`` for every row; a null text stays null with
    no lines.  A text copied to many sites keeps its lines, unless enough other texts
    have them too.  Rows with a missing or repeated ``doc_id`` are treated like others.
    """
    shared = boilerplate_lines(docs, min_sites)
    few = [row.line for row in shared.limit(FEW_LINES + 1).collect()]
    lines = F.split("text", "\n")
    if len(few) <= FEW_LINES:
        texts = docs.select("doc_id", "text", F.filter(lines, lambda x: ~line_key(x).isin(few)).alias("kept"))
    else:
        texts = look_up(docs, shared).select(
            "doc_id", "text", F.filter(lines, lambda x: ~F.array_contains("shared", line_key(x))).alias("kept")
        )
    n, kept = (F.when(F.col("text").isNull(), 0).otherwise(F.size(c)).cast("long") for c in (lines, F.col("kept")))
    return texts.select("doc_id", F.array_join("kept", "\n").alias("text"), n.alias("n_lines"), (n - kept).alias("n_removed"))


def look_up(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """``doc_id, text`` and the keys of the ``shared`` lines that each text holds."""
    # rows that got the same key by chance would only look up each other's shared lines too
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    found = (
        texts.select("row", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
        .join(shared, "line")
        .groupBy("row")
        .agg(F.collect_set("line").alias("shared"))
    )
    found = Scratch(docs.sparkSession, "boilerplate-found").store(found, "found")
    return texts.join(found, "row", "left").select(
        "doc_id", "text", F.coalesce("shared", F.array().cast("array<bigint>")).alias("shared")
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a folder without lines that many of its sources share."""
    return remove_boilerplate(spark.read.parquet(f"{tables_dir}/documents.parquet"))
