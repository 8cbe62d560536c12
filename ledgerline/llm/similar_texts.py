"""Group documents whose sets of word n-grams are similar, without missing a link.

Two sets with a Jaccard similarity of 0.8 share a key in an index.  Small sets
enter all their subsets of the sizes that such a pair must have in common; large
sets enter the first fifth of their shingles in one order for all, the most common
shingles last.  The size up to which subsets are used is the one with the least total cost.

A shared subset that is large enough proves a link, so small sets need no comparison:
all that are linked within a subset's list are linked with its smallest set.  The
inverted lists of shingles are scanned: their members are compared where a list is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.llm.components import connected_components
from ledgerline.llm.near_sets import digest, equal_sets, minhashes, packed, shared_lists, shingle_sets, similar_links, sketches
from ledgerline.llm.scratch import Scratch

SHINGLE_WORDS = 5
PERCENT = 80

#: Sets above this size never go by subsets, whose number grows too fast.
MOST_SUBSETS = 10
#: Index entries that cost as much as scanning one entry's inverted list.
SCAN_COST = 4
#: Shingles that are put last, by frequency; their number only decides how long lists get.
COMMON_SHINGLES = 200_000
#: A shingle is common if so many documents of one batch hold it.
COMMON_IN_BATCH = 4


def needed(a: int, b: int) -> int:
    """Shingles that sets of ``a`` and ``b`` must share to be linked."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def prefix_length(n: int) -> int:
    """Of this many first shingles, a linked set holds one among its own first."""
    return n - -(-PERCENT * n // 100) + 1


def subset_sizes(n: int, limit: int) -> set[int]:
    """What a set of ``n`` can have to share with sets of up to ``limit``."""
    return {needed(n, m) for m in range(-(-PERCENT * n // 100), min(limit, 100 * n // PERCENT) + 1)}


def subset_limit(sizes: dict[int, int]) -> int:
    """The boundary of least cost for ``sizes``, the number of sets by size."""

    def cost(limit: int) -> int:
        total = 0
        for n, count in sizes.items():
            if n <= limit:
                total += count * sum(comb(n, c) for c in subset_sizes(n, limit))
            if 100 * n >= PERCENT * (limit + 1):
                total += count * prefix_length(n) * (1 + SCAN_COST)
        return total

    return min(range(MOST_SUBSETS + 1), key=cost)


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size and digest of each document's set, and shingles ``common`` in a batch."""
    for batch in batches:
        found = [s for run in w.runs(batch.column("text")) for s in shingle_sets(run, SHINGLE_WORDS)]
        digests = np.array([digest(s) for s in found], np.uint64)
        names = ["doc_id", "value", "n", "common", "sketch"]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(digests.view(np.int64)),
                pa.array([len(s) for s in found], pa.int64()),
                pa.array(np.zeros(len(found), bool)),
                packed(sketches(minhashes(found))),
            ],
            names,
        )
        shingles, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
        often = n >= COMMON_IN_BATCH
        yield pa.RecordBatch.from_arrays(
            [
                pa.nulls(int(often.sum()), pa.int64()),
                pa.array(shingles[often].view(np.int64)),
                pa.array(n[often]),
                pa.array(often[often]),
                pa.nulls(int(often.sum()), pa.binary()),
            ],
            names,
        )


def _ranked(shingles: np.ndarray, common: np.ndarray, places: np.ndarray) -> np.ndarray:
    """In the order of the index: by hash, then the ``common`` ones by their ``places``."""
    if not len(common):
        return shingles
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    last = common[at] == shingles
    return np.concatenate([shingles[~last], shingles[last][np.argsort(places[at[last]])]])


def _index(
    limit: int, common: np.ndarray, places: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys, each with the size of its subset; 0 for a shingle of the inverted lists."""
        n, found, sizes = len(shingles), [], []
        if n <= limit:
            for size in subset_sizes(n, limit):
                subsets = np.array(list(combinations(shingles, size)), np.uint64)
                found.append(w.mix(subsets.sum(axis=1, dtype=np.uint64) + np.uint64(size)))
                sizes.append(np.full(len(subsets), size, np.int32))
        if 100 * n >= PERCENT * (limit + 1):
            found.append(_ranked(shingles, common, places)[: prefix_length(n)])
            sizes.append(np.zeros(len(found[-1]), np.int32))
        return np.concatenate(found), np.concatenate(sizes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for run in w.runs(batch.column("text")):
                sets = shingle_sets(run, SHINGLE_WORDS)
                found = [keys(s) if len(s) else none for s in sets]
                times = [len(k) for k, _ in found]
                yield _batch(
                    "key subset doc_id n",
                    np.concatenate([k for k, _ in found]).view(np.int64),
                    np.concatenate([sizes for _, sizes in found]),
                    np.repeat(ids[run.row : run.row + len(run)], times),
                    np.repeat(np.array([len(s) for s in sets], np.int32), times),
                )

    return index


def _subset_links(index: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between each subset's smallest set and the others that are
    small enough to be linked by having this subset in common."""
    small = index.where("subset > 0")
    least = small.groupBy("key", "subset").agg(F.min(F.struct("n", "doc_id")).alias("least"))
    return (
        small.join(least, ["key", "subset"])
        .where(f"doc_id <> least.doc_id and {100 + PERCENT} * subset >= {PERCENT} * (n + least.n)")
        .select(F.col("doc_id").alias("a"), F.col("least.doc_id").alias("b"))
        .distinct()
    )


def similar_groups(docs: DataFrame) -> DataFrame:
    """Each document's number of distinct five-word shingles (``n_shingles``) and its
    group (``component_id``): the smallest ``doc_id`` reachable over links, where two
    documents are linked when their sets have a Jaccard similarity of 0.8 or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are split at
    ASCII blanks and A-Z taken as a-z.  A text of fewer than five words is one
    shingle; a null or blank one has none, is linked with nothing and stays alone, as
    does a row without ``doc_id``.  Rows that repeat a ``doc_id`` share its group.
    """
    scratch = Scratch(docs.sparkSession, "similar")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = scratch.store(docs.mapInArrow(_describe, "doc_id long, value long, n long, common boolean, sketch binary"), "described")
    sets = described.where("not common")
    described_sets = sets.where("n > 0").select("doc_id", "n", "sketch")
    sizes = {
        r.n: r.docs
        for r in sets.where(f"n between 1 and {2 * MOST_SUBSETS}").groupBy("n").agg(F.count("*").alias("docs")).collect()
    }
    often = (
        described.where("common")
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "value")
        .limit(COMMON_SHINGLES)
        .select("value")
        .toArrow()
    )
    often = often["value"].to_numpy().view(np.uint64)
    by_hash = np.argsort(often)
    common, places = often[by_hash], (len(often) - by_hash).astype(np.int32)

    links, copies = equal_sets(sets, scratch)
    texts = docs.where("doc_id is not null and text is not null")
    index = scratch.store(
        texts.mapInArrow(_index(subset_limit(sizes), common, places), "key long, subset int, doc_id long, n int"), "index"
    )
    links = links.union(scratch.store(_subset_links(index), "subset-links"))
    lists = shared_lists(index.where("subset = 0").join(copies, "doc_id", "left_anti"), scratch)
    scratch.drop("index")
    links = links.union(similar_links(texts, described_sets, lists, SHINGLE_WORDS, PERCENT, scratch))
    groups = connected_components(links, scratch, "last")
    return sets.join(groups, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts.  Each row is decided by its
    own text, also where ids are missing or repeated; rows without words all stay."""
    scratch = Scratch(docs.sparkSession, "one-per-group")
    rows = scratch.store(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = similar_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    others = scratch.store(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_row")), "others")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar texts among the documents of a folder."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
