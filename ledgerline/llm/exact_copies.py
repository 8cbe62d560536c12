"""Find documents with equal texts, and the one of each group that stays.

Digests that very many documents share are split off: a frequent-items sketch (a
Misra-Gries summary, mergeable across tasks) names candidates, their true counts
and winners are aggregated, and these few rows are broadcast, so that their
copies are marked where they are read.  All other digests have small groups and
go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

BLANKS = " \t\n\x0b\x0c\r"

#: Digests that the sketch names at most; this bounds the broadcast table.
FREQUENT = 5_000
#: Items that the sketch follows, so that it finds the most frequent ones.  Groups that it
#: doesn't name are smaller than those it does and go through the shuffle.
SKETCHED = 50_000


def digests(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the digest of its text without blanks, its length in
    code points, and a row number that tells repeated rows apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(F.translate(text, BLANKS, ""), 256).alias("text_sha256"),
        F.char_length(text).alias("n_chars"),
        F.monotonically_increasing_id().alias("row"),
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are equal but for blanks (``\\x20``, ``\\x09`` to ``\\x0D``).

    Reads ``doc_id`` and ``text``; other columns are ignored and a null text counts
    as empty.  Returns every row's ``doc_id`` with ``keep_id`` (the row that stays:
    the longest original text, then the smallest ``doc_id``, nulls last),
    ``group_size``, ``kept`` and ``text_sha256``.  Of repeated rows one is kept.
    """
    spark = docs.sparkSession
    rows = Scratch(spark, "copies").store(digests(docs), "digests")
    better = F.struct((-F.col("n_chars")).alias("a"), F.col("doc_id").isNull().alias("b"), "doc_id", "row")

    item = F.xxhash64("text_sha256")
    frequent = (
        rows.select(item.alias("item"))
        .agg(F.expr(f"approx_top_k(item, {FREQUENT}, {SKETCHED})").alias("top"))
        .select(F.explode("top").alias("top"))
        .where("top.count > 1")
        .select("top.item")
    )
    winners = (
        rows.withColumn("item", item)
        .join(F.broadcast(frequent), "item", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min(better).alias("best"), F.count("*").alias("group_size"))
    )
    marked = rows.join(F.broadcast(winners), "text_sha256", "left")
    group = Window.partitionBy("text_sha256")
    others = (
        marked.where("best is null")
        .withColumn("best", F.min(better).over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return (
        marked.where("best is not null")
        .unionByName(others)
        .select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("best.row")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that repeat a ``doc_id`` with an equal text count as one document and one
    of them stays.
    """
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), BLANKS, ""), 256)

    def key(text_digest: Column) -> Column:
        return F.unhex(F.sha2(F.concat_ws(":", text_digest, F.col("doc_id").cast("string")), 256)).alias("_copy_key")

    found = exact_copies(docs).groupBy(key(F.col("text_sha256"))).agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    # stored, so that Spark knows how few they are and needn't shuffle the texts to meet them
    scratch = Scratch(docs.sparkSession, "copies")
    found = scratch.store(found.where("not kept or times > 1"), "found")
    repeated = scratch.store(found.where("kept").select("_copy_key"), "repeated")
    rows = docs.withColumn("_copy_key", key(digest))
    order = Window.partitionBy("_copy_key").orderBy(F.char_length("text").desc_nulls_last())
    once = rows.join(repeated, "_copy_key").withColumn("_copy_nth", F.row_number().over(order)).where("_copy_nth = 1")
    return rows.join(found.select("_copy_key"), "_copy_key", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts in the documents of a folder."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
