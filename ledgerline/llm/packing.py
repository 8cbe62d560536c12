"""Pack tokenized documents into training sequences of one length.

Each task packs the documents of its own partition, a bounded number of tokens
at a time, so nothing is shuffled and no plan has to fit in one place.  What a
document has beyond whole sequences is packed by combinations: a non-negative
least-squares fit says how often each combination of a few length classes that
fills a sequence should be used for the lengths at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokens import RANKS_FILE, encoder

END_OF_TEXT = 1

#: Tokens packed together; the last sequence of each such lot may be padded.
LOT_TOKENS = 4_000_000
#: Length classes in a sequence, and most pieces in a combination.
CLASSES, DEPTH = 32, 4

_PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=1)
def combinations() -> np.ndarray:
    """Every way to fill a sequence with up to ``DEPTH`` length classes: how many
    pieces of each class (columns) a combination (row) takes."""
    found = []

    def extend(left: int, largest: int, taken: list[int]) -> None:
        if not left:
            found.append(np.bincount(taken, minlength=CLASSES + 1)[1:])
        elif len(taken) < DEPTH:
            for size in range(min(left, largest), 0, -1):
                extend(left - size, size, [*taken, size])

    extend(CLASSES, CLASSES, [])
    return np.array(found, float)


def repeat_counts(histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: the non-negative least-squares fit to
    the number of pieces per class, by accelerated projected gradient, rounded down."""
    uses = combinations()
    step = 1 / np.linalg.norm(uses, 2) ** 2
    x = y = np.zeros(len(uses))
    for k in range(1, 400):
        new = np.maximum(0, y - step * (uses @ (y @ uses - histogram)))
        x, y = new, new + (k - 1) / (k + 2) * (new - x)
    return np.floor(x + 1e-6).astype(int)


def pack_lengths(lengths: np.ndarray, size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (text, start, length) that hold every token once."""
    full = [[(int(i), k * size, size)] for i in np.flatnonzero(lengths >= size) for k in range(lengths[i] // size)]
    rest = lengths % size
    by_length: dict[int, list[int]] = {}
    for i in np.flatnonzero(rest):
        by_length.setdefault(int(rest[i]), []).append(int(i))
    there = sum(1 << n for n in by_length)  # bit n: pieces of n tokens are left

    def take(most: int, least: int = 1) -> int:
        """The longest piece left of ``least`` to ``most`` tokens, or 0."""
        nonlocal there
        n = (there & ((1 << (most + 1)) - 1)).bit_length() - 1
        return n if n >= least else 0

    def put(sequence: list[tuple[int, int, int]], n: int) -> None:
        nonlocal there
        i = by_length[n].pop()
        if not by_length[n]:
            there ^= 1 << n
        sequence.append((i, int(lengths[i]) - n, n))

    width = -(-size // CLASSES)
    classes = np.bincount(-(-rest[rest > 0] // width), minlength=CLASSES + 1)[1 : CLASSES + 1]
    packed = []
    for uses, times in zip(combinations(), repeat_counts(classes), strict=True):
        if not times:
            continue
        wanted = [c + 1 for c in range(CLASSES - 1, -1, -1) for _ in range(int(uses[c]))]
        for _ in range(times):
            sequence, left = [], size
            for c in wanted[:-1]:
                if n := take(min(left, c * width), (c - 1) * width + 1):
                    put(sequence, n)
                    left -= n
            while n := take(left):  # the closest fits close the sequence
                put(sequence, n)
                left -= n
            if sequence:
                packed.append(sequence)
    # what is left goes longest first into new sequences and is cut where one is full
    sequence, left = [], size
    while n := take(size):
        put(sequence, n)
        left -= n
        while left > 0 and (n := take(left)):
            put(sequence, n)
            left -= n
        if left < 0:
            i, start, n = sequence.pop()
            packed.append([*sequence, (i, start, n + left)])
            sequence, left = [(i, start + n + left, -left)], size + left
        if not left:
            packed.append(sequence)
            sequence, left = [], size
    return [*full, *packed, *([sequence] if sequence else [])]


def _pack(path: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        next_id = TaskContext.get().partitionId() << 40
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        held = 0

        def lot() -> pa.RecordBatch:
            nonlocal next_id
            lengths = np.array([len(t) for t in texts], np.int64)
            sequences = pack_lengths(lengths, size)
            pieces = np.array([p for s in sequences for p in s], np.int64).reshape(-1, 3)
            count = np.array([len(s) for s in sequences], np.int64)
            ids = [texts[i][a : a + n] for i, a, n in pieces]
            ends = np.cumsum(pieces[:, 2])
            before = np.concatenate([[0], ends])[np.repeat(np.cumsum(count) - count, count)]
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_ids[i] for i in pieces[:, 0]], pa.int64()),
                    pa.array(pieces[:, 1]),
                    pa.array(pieces[:, 2]),
                    pa.Array.from_buffers(
                        pa.binary(),
                        len(ids),
                        [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32)), pa.py_buffer(np.concatenate(ids))],
                    ),
                    pa.array(lengths[pieces[:, 0]]),
                    pa.array(np.repeat(next_id + np.arange(len(sequences)), count)),
                    pa.array(ends - pieces[:, 2] - before),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            next_id += len(sequences)
            return out

        for batch in batches:
            names, column = batch.column("doc_id").to_pylist(), batch.column("text")
            for name, text in zip(names, column, strict=True):
                ids = encode(text.as_py() or "")
                ids.append(END_OF_TEXT)
                doc_ids.append(name)
                texts.append(np.array(ids, np.uint32))
                held += len(ids)
                if held >= LOT_TOKENS:
                    yield lot()
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield lot()

    return pack


def pack_documents(docs: DataFrame, ranks_path: str, sequence_tokens: int = 2048) -> DataFrame:
    """Cut and pack ``docs`` (``doc_id``, ``text``) into sequences of ``sequence_tokens``.

    Returns one row per piece: its document, the document's ids before it, its
    length and ids (little-endian unsigned 32-bit), the document's number of ids,
    and its sequence and place there.  Each text is followed by the end-of-text id,
    which is all that a null or empty text gives.  Only texts longer than a sequence
    and the last ones of a lot are cut.  Rows that repeat a ``doc_id`` are packed
    one by one; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_pack(ranks_path, sequence_tokens), _PIECES)


def packed_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents of a folder packed into sequences of 2,048 tokens, with a
    checksum in place of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
