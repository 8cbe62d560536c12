"""Find similar sets of word n-grams among the members of inverted lists.

No step makes a row for each pair.  The members of a list are compared where the list
is read, and only the links that hold its groups together are returned:

1. MinHash values of 64 bytes leave out the pairs of a list that are clearly different.
   Of pairs at a similarity of 0.8, they leave out less than one in a billion.
2. What is left forms groups over all lists.  Each group's texts meet in a task, or in
   one task for every two of its parts if they are many, and are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.llm.components import connected_components
from ledgerline.llm.scratch import FILTER_BEFORE_JOIN, Scratch

#: MinHash values of a set, and how many of them similar sets have in common.
VALUES = 64
COMMON_VALUES = 28
#: Buckets of a set's outline.
OUTLINE = 128
#: Members of a list, and shingles of a group, that one part holds, about.
LIST_PART = 8_000
GROUP_PART = 2_000_000


def shingle_sets(run: w.Words, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text, A-Z taken as a-z; a text
    of fewer words is one shingle, and one without words has none."""
    words = run.hashes(lower=True)
    grams = w.ngram_hashes(words, size)
    count = np.diff(run.first)
    short = np.where(count < size, count, 0)
    whole = w.sequence_hashes(words, run.first[:-1], run.first[:-1] + short)
    return [
        np.unique(grams[a : b - size + 1]) if b - a >= size else whole[i : i + (b > a)]
        for i, (a, b) in enumerate(zip(run.first[:-1], run.first[1:], strict=True))
    ]


_ORDERS = w.mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """``VALUES`` 64-bit values for each set.  Two sets agree in a value as often as their
    Jaccard similarity says.  Empty sets have zeros."""
    found = np.zeros((len(sets), VALUES), np.uint64)
    filled = [len(s) > 0 for s in sets]
    if any(filled):
        shingles = np.concatenate(sets)
        starts = np.cumsum([0, *map(len, sets)])[:-1][filled]
        found[filled] = w.mix(np.stack([np.minimum.reduceat(shingles * order, starts) for order in _ORDERS], axis=1))
    return found


def sketches(values: np.ndarray) -> np.ndarray:
    """One byte of each of the :func:`minhashes`."""
    return (values >> np.uint64(56)).astype(np.uint8)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of bytes as one binary value."""
    return pa.array([r.tobytes() for r in rows], pa.binary())


def outline(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall in each bucket.  Sets differ by at least as many shingles
    as their outlines do."""
    return np.minimum(np.bincount(shingles >> np.uint64(57), minlength=OUTLINE), 255).astype(np.uint8)


def digest(shingles: np.ndarray) -> np.uint64:
    """Equal for equal sets."""
    return w.mix(shingles).sum(dtype=np.uint64)


def is_similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union."""
    both = np.isin(one, other, assume_unique=True).sum()
    return bool(100 * both >= percent * (len(one) + len(other) - both))


def linked_rows(
    group: np.ndarray,
    n: np.ndarray,
    percent: int,
    near: Callable[[np.ndarray, np.ndarray], np.ndarray],
    confirmed: Callable[[int, int], bool] = lambda one, other: True,
) -> np.ndarray:
    """For each row the first row that it is linked with over others of its ``group``.

    Rows are sorted by group and set size ``n``.  Each is compared with the next one, then
    with the second next, and so on; rows that are linked already are passed over.
    ``near`` tells which of many pairs of rows can be linked, ``confirmed`` whether one is.
    """
    first = np.arange(len(n))
    one, step = first[:-1], 1

    def find(row: int) -> int:
        while first[row] != row:
            row = first[row]
        return row

    while len(one):
        other = one + step
        goes_on = (group[one] == group[other]) & (100 * n[one] >= percent * n[other])
        one, other = one[goes_on], other[goes_on]
        apart = first[one] != first[other]
        a, b = one[apart], other[apart]
        possible = near(a, b)
        for i, j in zip(a[possible].tolist(), b[possible].tolist(), strict=True):
            low, high = sorted((find(i), find(j)))
            if low != high and confirmed(i, j):
                first[high] = low
        while possible.any() and (first != first[first]).any():
            first = first[first]
        step += 1
        one = one[one + step < len(n)]
    return first


def _whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that hold whole groups of equal values ``by``, with the number of each row's group."""
    rest = None
    for batch in batches:
        batch = pa.concat_batches([rest, batch]) if rest else batch
        number = _numbers(batch, by)
        cut = int(np.searchsorted(number, number[-1])) if len(number) else 0
        yield batch.slice(0, cut), number[:cut]
        rest = batch.slice(cut)
    if rest:
        yield rest, _numbers(rest, by)


def _numbers(batch: pa.RecordBatch, by: list[str]) -> np.ndarray:
    changes = np.zeros(len(batch), bool)
    for name in by:
        values = batch.column(name).to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return np.cumsum(changes)


def _links(ids: pa.Array, first: np.ndarray) -> pa.RecordBatch:
    """The rows that are linked with an earlier one, as ``a`` and ``b``."""
    later = np.flatnonzero(first != np.arange(len(first)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(later)), ids.take(pa.array(first[later]))], ["a", "b"])


def _alike(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (values[a] == values[b]).sum(axis=1) >= COMMON_VALUES


def _possible(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each list between sets that can be similar."""
        for batch, group in _whole_groups(batches, ["key", "one", "other"]):
            values = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, VALUES)
            first = linked_rows(group, batch.column("n").to_numpy(), percent, partial(_alike, values))
            yield _links(batch.column("doc_id"), first)

    return possible


def _exact(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each group, by the whole sets of its texts."""
        for batch, group in _whole_groups(batches, ["key", "one", "other"]):
            sets = [s for run in w.runs(batch.column("text")) for s in shingle_sets(run, size)]
            n = np.array([len(s) for s in sets], np.int64)
            order = np.lexsort([n, group])
            sets, n = [sets[i] for i in order], n[order]
            values = sketches(minhashes(sets))
            outlines = np.array([outline(s) for s in sets], np.int16).reshape(-1, OUTLINE)

            def near(a: np.ndarray, b: np.ndarray, n=n, values=values, outlines=outlines) -> np.ndarray:
                differ = np.abs(outlines[a] - outlines[b]).sum(axis=1)
                return _alike(values, a, b) & ((100 + percent) * differ <= (100 - percent) * (n[a] + n[b]))

            same = lambda i, j, sets=sets: is_similar(sets[i], sets[j], percent)
            yield _links(batch.column("doc_id").take(pa.array(order)), linked_rows(group[order], n, percent, near, same))

    return exact


def _dealt(rows: DataFrame, parts: Column) -> DataFrame:
    """The members of each ``key`` together, or every two of its ``parts`` where there are several."""
    own = F.pmod(F.xxhash64("doc_id"), "parts")
    return (
        rows.withColumn("parts", parts)
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"))
        .withColumns({"one": F.least("own", "with"), "other": F.greatest("own", "with")})
        .drop("parts", "own", "with")
        .repartition("key", "one", "other")
    )


def equal_sets(sets: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Links (``a``, ``b``) from documents to the first one with an equal set, and the ids
    that it can stand for: those without another text of their own.

    ``sets`` has ``doc_id``, the size ``n`` and the digest ``value`` of each set."""
    filled = sets.where("n > 0 and doc_id is not null")
    first = filled.groupBy("value", "n").agg(F.min("doc_id").alias("b"), F.count("*").alias("times")).where("times > 1")
    copies = filled.join(scratch.store(first, "first"), ["value", "n"]).where("doc_id <> b")
    links = scratch.store(copies.select(F.col("doc_id").alias("a"), "b"), "equal")
    once = filled.groupBy("doc_id").agg(F.count("*").alias("times")).where("times = 1")
    return links, links.select(F.col("a").alias("doc_id")).join(once, "doc_id", "left_semi")


def shared_lists(index: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows (``key``, ``doc_id``) of keys that several documents have, with the number
    of their rows, ``docs``."""
    ends = [F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("docs")]
    shared = scratch.store(index.groupBy("key").agg(*ends).where("low < high").select("key", "docs"), "shared")
    return scratch.store(index.select("key", "doc_id").join(shared, "key"), "lists")


def similar_links(texts: DataFrame, sets: DataFrame, lists: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents of ``lists`` which share a key and
    whose sets of ``size``-word shingles are similar, directly or over others.

    ``texts`` has ``doc_id`` and ``text``, ``sets`` each set's ``doc_id``, size ``n`` and
    ``sketch``.
    """
    members = _dealt(lists.join(sets, "doc_id"), F.ceil(F.col("docs") / LIST_PART))
    ordered = members.select("key", "one", "other", "doc_id", "n", "sketch").sortWithinPartitions("key", "one", "other", "n")
    possible = scratch.store(ordered.mapInArrow(_possible(percent), "a long, b long").distinct(), "possible")
    scratch.drop("lists")

    groups = scratch.store(connected_components(possible, scratch, "possible"), "groups")
    weights = groups.join(sets, "doc_id").groupBy("component_id").agg(F.sum("n").alias("shingles"))
    parts = scratch.store(groups.join(weights, "component_id").select("doc_id", F.col("component_id").alias("key"), "shingles"), "parts")
    # few texts are in a group, so the others are left out before the shuffle
    together = _dealt(texts.join(parts.where("shingles > 0"), "doc_id"), F.ceil(F.col("shingles") / GROUP_PART))
    ordered = together.select("key", "one", "other", "doc_id", "text").sortWithinPartitions("key", "one", "other")
    return scratch.store(ordered.mapInArrow(_exact(size, percent), "a long, b long"), "similar", FILTER_BEFORE_JOIN)
