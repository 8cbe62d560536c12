"""Find benchmark items inside documents.

Every window as long as an item is a candidate, but only windows that share a
five-word shingle with the benchmark can be similar to an item, so only these are
fingerprinted, equal ones once.  Their 256-bit SimHash is cut into 16 blocks.  Two
fingerprints within the search radius differ by two bits at most in some block, so
an equality join with every such variant of the items' blocks finds all these pairs.
Pairs found are decided by the exact similarity of their shingles, weighted by how
often each occurs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

#: A fingerprint has four parts of 64 bits and each part four blocks of 16.
PARTS, BLOCK_BITS = 4, 16
BLOCKS = PARTS * 64 // BLOCK_BITS
#: Bits of an item's block that may differ.
BLOCK_ERRORS = 2
#: The widest radius that this guarantees: with 48 differing bits, each of the 16
#: blocks could hold three.  At a similarity of 0.8 about 39 bits differ, with a
#: standard deviation of 6.
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1

#: Shingles of a benchmark that may be broadcast; a larger one joins by shuffle.
BROADCAST_SHINGLES = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, first: Column, last: Column, step: int = 1) -> Column:
    """Hashes of the shingles that start at the 0-based words ``first`` to ``last``."""
    at = F.when(last >= first, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))


def numbered(values: Column) -> Column:
    """Tell repeats apart, so that set operations count every occurrence."""
    return F.transform(
        values, lambda x, i: F.xxhash64(x, F.size(F.filter(F.slice(values, F.lit(1), i), lambda y: y == x)))
    )


def simhash(values: Column, part: int) -> Column:
    """64 bits of a fingerprint, each with what most of the values have there."""

    def bit(k: Column) -> Column:
        ones = F.size(F.filter(values, lambda x: F.call_function("getbit", F.xxhash64(x, F.lit(part)), k) == 1))
        return F.when(2 * ones > F.size(values), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(
            F.lit(0).cast("long")
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, k: all_.bitwiseOR(bit(k)))


def blocks(parts: list[Column]) -> Column:
    """The numbered blocks of a fingerprint, each as one integer."""
    per_part = 64 // BLOCK_BITS
    return F.array(
        *(
            (
                F.shiftrightunsigned(parts[k // per_part], k % per_part * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
                + F.lit(k << BLOCK_BITS)
            ).cast("int")
            for k in range(BLOCKS)
        )
    )


def variants(block: Column) -> Column:
    """A block with up to ``BLOCK_ERRORS`` of its bits changed in every way."""
    changes = [
        reduce(or_, (1 << bit for bit in bits), 0) for n in range(BLOCK_ERRORS + 1) for bits in combinations(range(BLOCK_BITS), n)
    ]
    return F.transform(F.array(*map(F.lit, changes)), lambda change: block.bitwiseXOR(change))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold a benchmark item, word for word or nearly.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored.  Returns ``doc_id, item_id,
    start_word, similarity`` with the most similar window per document and item.
    Case and punctuation don't count.  Null and empty texts hold nothing; items of
    fewer than five words are ordinary phrases and are skipped.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), words(F.col("text")).alias("words"))
        .where(F.size("words") >= SHINGLE_WORDS)
        .select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            F.size("words").alias("n_words"),
            shingles(F.col("words"), F.lit(0), F.size("words") - SHINGLE_WORDS).alias("shingles"),
        )
    )
    scratch = Scratch(docs.sparkSession, "benchmark")
    items = scratch.store(items, "items")
    found = items.agg(F.min("n_words").alias("shortest"), F.sum(F.size("shingles")).alias("shingles")).first()
    if not found.shingles:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start_word int, similarity double")
    # a similar window holds more than eight ninths of an item's shingles, so
    # that every fourth shingle of a document meets one of them
    step = min(4, found.shortest - SHINGLE_WORDS + 1)
    # many items may begin with the same phrase
    seeds = items.select("n_words", F.posexplode("shingles").alias("item_at", "shingle")).distinct()
    if found.shingles <= BROADCAST_SHINGLES:
        seeds = F.broadcast(seeds)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    in_docs = texts.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", F.posexplode(shingles(F.col("words"), F.lit(0), F.size("words") - SHINGLE_WORDS, step)).alias("nth", "shingle")
    )
    starts = (
        in_docs.join(seeds, "shingle")
        .select("doc_id", "n_words", F.greatest(F.lit(0), F.col("nth") * step - F.col("item_at")).alias("start"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "n_words")).alias("starts"))
    )
    # stored, so that Spark knows how few they are and needn't shuffle the texts to meet them
    starts = scratch.store(starts, "starts")
    windows = (
        texts.join(starts, "doc_id")
        .select("doc_id", words(F.col("text")).alias("words"), "starts")
        .select("doc_id", "words", F.inline("starts"))
        .select(
            "doc_id",
            "n_words",
            "start",
            shingles(
                F.col("words"), F.col("start"), F.least(F.col("start") + F.col("n_words"), F.size("words")) - SHINGLE_WORDS
            ).alias("shingles"),
        )
        .where(F.size("shingles") > 0)
    )
    windows = scratch.store(windows.withColumn("passage", F.xxhash64("n_words", "shingles")), "windows")
    similar = similar_passages(windows.select("passage", "n_words", "shingles").dropDuplicates(["passage"]), items, scratch)
    return (
        windows.join(similar, "passage")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.similarity")
    )


def similar_passages(passages: DataFrame, items: DataFrame, scratch: Scratch) -> DataFrame:
    """``passage, item_id, similarity`` of the passages that are similar to an item.

    Reads ``n_words`` and ``shingles`` of both, beside the unique keys ``passage`` and
    ``item``; only those of equal ``n_words`` are compared.
    """
    prints = [f"print_{part}" for part in range(PARTS)]
    # stored, so that fingerprints are made once and their sizes are known
    passages, items = (
        scratch.store(
            rows.select(
                "*",
                numbered(F.col("shingles")).alias("numbered"),
                *(simhash(F.col("shingles"), part).alias(name) for part, name in enumerate(prints)),
            ).drop("shingles"),
            name,
        )
        for rows, name in ((passages, "passages"), (items, "item-prints"))
    )
    in_docs = passages.select("passage", "n_words", *prints, F.explode(blocks([F.col(p) for p in prints])).alias("block"))
    in_items = items.select(
        "item",
        "n_words",
        *(F.col(p).alias(f"item_{p}") for p in prints),
        F.explode(F.flatten(F.transform(blocks([F.col(p) for p in prints]), variants))).alias("block"),
    )
    differ = reduce(add, (F.bit_count(F.col(p).bitwiseXOR(F.col(f"item_{p}"))) for p in prints))
    pairs = (
        in_docs.join(scratch.store(in_items, "item-blocks"), ["n_words", "block"])
        .where(differ <= RADIUS)
        .select("passage", "item")
        .distinct()
    )
    common = F.size(F.array_intersect("numbered", "item_shingles"))
    return scratch.store(
        pairs.join(passages.select("passage", "numbered"), "passage")
        .join(items.select("item", "item_id", F.col("numbered").alias("item_shingles")), "item")
        .select("passage", "item_id", (common / (F.size("numbered") + F.size("item_shingles") - common)).alias("similarity"))
        .where(F.col("similarity") >= MIN_SIMILARITY),
        "similar",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay.
    Each row is decided by its own text, also where ids are missing or repeated."""
    scratch = Scratch(docs.sparkSession, "contaminated")
    rows = scratch.store(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = benchmark_passages(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    found = scratch.store(found.select(F.col("doc_id").alias("_row")).distinct(), "found")
    return rows.join(found, "_row", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents of a folder."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_passages(docs, benchmark)
