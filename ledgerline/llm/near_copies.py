"""Find near copies of documents by their MinHash signatures.

A signature has 35 values of 16 bits, each the least of a set's shingles under another
order, so that two sets agree in as many values, on average, as their Jaccard similarity
says.  To find signatures at a small Hamming distance, they are split into chunks of five
values.  Two signatures that differ in up to 13 values have a chunk that differs in one at
most, so every chunk enters an index under each four of its values.

All pairs within that distance meet in the index; of pairs at a similarity of exactly 0.85,
four in a million are farther apart in every chunk.  Those that meet are compared by
their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.llm.components import connected_components
from ledgerline.llm.near_sets import digest, equal_sets, minhashes, packed, shared_lists, shingle_sets, similar_links, sketches
from ledgerline.llm.scratch import Scratch

SHINGLE_WORDS = 3
PERCENT = 85

CHUNKS = 7
#: Values in a chunk, and how many of them may differ.
CHUNK = 5
ERRORS = 1

_KEPT = [np.array(c) for c in combinations(range(CHUNK), CHUNK - ERRORS)]
_PLACES = w.mix(np.arange(1000, 1000 + CHUNK, dtype=np.uint64)) | np.uint64(1)


def index_keys(values: np.ndarray) -> np.ndarray:
    """The keys of each signature: its chunks without every choice of ``ERRORS`` values."""
    values = values[:, : CHUNKS * CHUNK] >> np.uint64(48)
    chunks = (values.reshape(-1, CHUNKS, CHUNK) + np.uint64(1)) * _PLACES
    number = np.arange(CHUNKS, dtype=np.uint64) << np.uint64(8)
    keys = [w.mix(chunks[:, :, kept].sum(axis=2, dtype=np.uint64) ^ w.mix(number + np.uint64(i + 1))) for i, kept in enumerate(_KEPT)]
    return np.concatenate(keys, axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size, digest, sketch and index keys of each document's set."""
    for batch in batches:
        for run in w.runs(batch.column("text")):
            sets = shingle_sets(run, SHINGLE_WORDS)
            n = np.array([len(s) for s in sets], np.int64)
            values = minhashes(sets)
            keys = index_keys(values[n > 0])
            ends = np.cumsum(np.where(n > 0, keys.shape[1], 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(run.row, len(run)),
                    pa.array(n),
                    pa.array(np.array([digest(s) for s in sets], np.uint64).view(np.int64)),
                    packed(sketches(values)),
                    pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(keys.ravel().view(np.int64))),
                ],
                ["doc_id", "n", "value", "sketch", "keys"],
            )


def near_copies(docs: DataFrame) -> DataFrame:
    """Each document's number of distinct three-word shingles (``n_shingles``), its group
    (``component_id``) and whether it stands for the group (``kept``).

    Two documents are linked when their sets have a Jaccard similarity of 0.85 or more; a
    group is all that links connect, named by its smallest ``doc_id``, the one that stays.
    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are split at ASCII
    blanks and A-Z taken as a-z.  A text of fewer than three words is one shingle; a null
    or blank one has none and stays alone, as does a row without ``doc_id``, which is kept.
    Rows that repeat a ``doc_id`` share its group.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = docs.mapInArrow(_describe, "doc_id long, n long, value long, sketch binary, keys array<long>")
    sets = scratch.store(described, "sets")
    links, copies = equal_sets(sets, scratch)
    filled = sets.where("n > 0 and doc_id is not null")
    index = filled.select("doc_id", "keys").join(copies, "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    lists = shared_lists(index, scratch)
    texts = docs.where("doc_id is not null and text is not null")
    similar = similar_links(texts, filled.select("doc_id", "n", "sketch"), lists, SHINGLE_WORDS, PERCENT, scratch)
    groups = connected_components(links.union(similar), scratch, "last")
    group = F.coalesce("component_id", "doc_id")
    return sets.join(groups, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), group.alias("component_id"), group.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def near_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among the documents of a folder."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
