"""Words and word n-grams of Arrow string columns, hashed with numpy.

A word is a run of characters other than the six ASCII blanks (``\\x20`` and
``\\x09`` to ``\\x0D``).  These are single bytes in UTF-8, so words are found on
the column's bytes without making a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse; kept up to the size of a usual run."""
    if n <= len(_powers[0]):
        return _powers
    size = max(n, RUN_BYTES + 1)
    made = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    if n <= 2 * RUN_BYTES:
        _powers[:] = made
    return made


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, equal for equal sequences."""
    up, down = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of a run of texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    row: int

    def __len__(self) -> int:
        """Number of texts."""
        return len(self.first) - 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; ``lower`` takes A-Z as a-z."""
        return sequence_hashes((_LOWER_VALUES if lower else _BYTE_VALUES)[self.data], self.starts, self.ends)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on.  The last ``size - 1`` words
    start none; an n-gram may run over the end of a text, which callers leave out."""
    starts = np.arange(max(0, len(words) - size + 1))
    return sequence_hashes(words, starts, starts + size)


def runs(texts: pa.Array) -> Iterator[Words]:
    """Words of a column in runs of whole texts; a null text has none.  ``row`` is
    the position of a run's first text in the column."""
    texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1)
        bounds = offsets[at : to + 1] - offsets[at]
        data = body[offsets[at] : offsets[to]]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IS_WORD[data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges + 1]
        stops[edges - 1] = inside[edges]
        starts = np.flatnonzero(begins)
        yield Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds), at)
        at = to
