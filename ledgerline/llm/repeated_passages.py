"""Remove passages that an earlier document already holds.

Windows of words are compared level by level.  A level looks at windows of one
length; only those that occur in several documents are extended to about twice
that length for the next level, up to the wanted length or until none is left.
Before the last level one window stands for its neighbours: the one with the
smallest hash among those inside a window of the next length.  Equal passages
choose equal windows, so nothing repeated is missed, and only a quarter of the
corpus' windows is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.llm.scratch import Scratch

#: The first level's windows have this many words at most.
FIRST_WORDS = 7

_CLEANED = (
    "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"
)


def level_lengths(min_words: int) -> list[int]:
    """Window lengths of the levels; each is at most twice the one before."""
    lengths = [min_words]
    while lengths[0] > FIRST_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _smallest_inside(windows: np.ndarray, count: int) -> np.ndarray:
    """For each position, which of the ``count`` windows from there on has the smallest hash."""
    n = max(0, len(windows) - count + 1)
    best, at = windows[:n].copy(), np.arange(n)
    for k in range(1, count):
        less = windows[k : k + n] < best
        best[less] = windows[k : k + n][less]
        at[less] = np.flatnonzero(less) + k
    return at


def _inside_text(run: w.Words, length: int, n: int) -> np.ndarray:
    """Which of the first ``n`` windows end in the text that they start in."""
    last = np.repeat(run.first[1:], np.diff(run.first))[:n]
    return np.arange(n) + length <= last


def _held(values: np.ndarray, run: w.Words, known: pa.ListArray) -> np.ndarray:
    """Whether each window is in its text's list of ``known`` windows."""
    out = np.zeros(len(values), bool)
    for i in range(len(run)):
        a, b = run.first[i], min(run.first[i + 1], len(values))
        if a < b and known[run.row + i].is_valid:
            out[a:b] = np.isin(values[a:b], known[run.row + i].values.to_numpy().view(np.uint64))
    return out


def _level(lengths: list[int], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of level ``k`` by document, as far as the level before leaves them open."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for run in w.runs(batch.column("text")):
                words = run.hashes()
                found = w.ngram_hashes(words, lengths[k])
                take = _inside_text(run, lengths[k], len(found))
                if k:
                    before = w.ngram_hashes(words, lengths[k - 1])
                    open_ = _held(before, run, batch.column("known"))
                    take &= open_[_smallest_inside(before, lengths[k] - lengths[k - 1] + 1)]
                if k + 1 < len(lengths):
                    chosen = _smallest_inside(found, lengths[k + 1] - lengths[k] + 1)
                    marked = np.zeros(len(found), bool)
                    marked[chosen[_inside_text(run, lengths[k + 1], len(chosen))]] = True
                    take &= marked
                at = np.flatnonzero(take)
                text = np.searchsorted(run.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[at].view(np.int64)), pa.array(ids[run.row + text])], ["window", "doc_id"]
                )

    return windows


def _without(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without the words that their ``known`` windows of ``length`` words cover."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in w.runs(batch.column("text")):
                found = w.ngram_hashes(run.hashes(), length)
                hit = np.flatnonzero(_held(found, run, batch.column("known")) & _inside_text(run, length, len(found)))
                n = len(run.starts)
                change = np.bincount(hit, minlength=n + 1)[: n + 1] - np.bincount(hit + length, minlength=n + 1)
                gone = np.cumsum(change)[:n] > 0
                yield _cleaned(batch, run, gone)

    return clean


def _cleaned(batch: pa.RecordBatch, run: w.Words, gone: np.ndarray) -> pa.RecordBatch:
    kept = np.flatnonzero(~gone)
    per_text = np.searchsorted(kept, run.first)
    # a kept word goes out with the blank behind it, but for the last one of its text
    last = np.zeros(len(kept), bool)
    last[per_text[1:][np.diff(per_text) > 0] - 1] = True
    starts, ends = run.starts[kept], run.ends[kept] + ~last
    data = run.data.copy()
    data[run.ends[kept][~last]] = 0x20
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    np.subtract.at(change, ends, 1)
    out = data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    sizes = np.concatenate([[0], np.cumsum(ends - starts)])
    texts = pa.LargeStringArray.from_buffers(
        len(run), pa.py_buffer(sizes[per_text].astype(np.int64)), pa.py_buffer(out)
    ).cast(pa.string())

    count = np.diff(run.first)
    text = np.repeat(np.arange(len(run)), count)
    fresh = np.ones(len(gone), bool)
    fresh[1:] = text[1:] != text[:-1]
    begins = np.flatnonzero(gone & (fresh | ~np.concatenate([[False], gone[:-1]])))
    final = np.concatenate([fresh[1:], [True]])[: len(gone)]
    stops = np.flatnonzero(gone & (final | ~np.concatenate([gone[1:], [False]]))) + 1
    own = run.first[text[begins]]
    spans = pa.StructArray.from_arrays(
        [pa.array((begins - own).astype(np.int32)), pa.array((stops - own).astype(np.int32))], ["start", "end"]
    )
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id").slice(run.row, len(run)),
            texts,
            pa.array(count),
            pa.array(count - np.diff(per_text)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, run.first).astype(np.int32)), spans),
        ],
        ["doc_id", "text", "n_words", "n_removed", "removed"],
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Each document without the passages of ``min_words`` or more words that a
    document with a smaller ``doc_id`` holds as well.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: the kept words joined by one space (``text``), the number of words
    and of removed words, and the removed spans as word positions.  A null or blank
    text gives an empty one.  Rows that share a ``doc_id`` never remove each other's
    words; a row without ``doc_id`` stays whole and removes nothing.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lengths = level_lengths(min_words)
    known = None
    for k, length in enumerate(lengths):
        open_docs = docs.where("doc_id is not null")
        if known is not None:
            open_docs = open_docs.join(known, "doc_id")
        windows = open_docs.mapInArrow(_level(lengths, k), "window long, doc_id long")
        if k:
            windows = scratch.store(windows, f"windows-{length}")
        repeated = scratch.store(
            windows.groupBy("window")
            .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .where("first_id < last_id")
            .select("window", "first_id"),
            f"repeated-{length}",
        )
        again = windows.join(repeated, "window")
        if length == min_words:
            again = again.where("doc_id > first_id")
        known = scratch.store(
            again.groupBy("doc_id").agg(F.collect_set("window").alias("known")), f"known-{length}"
        )
        scratch.drop(f"windows-{length}", f"repeated-{length}", *([f"known-{lengths[k - 1]}"] if k else []))
        if known.isEmpty():
            break
    return docs.join(known, "doc_id", "left").mapInArrow(_without(min_words), _CLEANED)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without 13-word passages that an earlier document holds: word
    counts and a digest of what stays, per document."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
