"""Byte-level BPE token ids.

The ids are those of the ``tokenizers`` file ``byte_bpe_50k.json``; the same
vocabulary, kept as ranks for ``tiktoken``, encodes several times faster.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: How the tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: ``PATTERN`` goes back over a run of blanks, for which ``tiktoken`` has room up to a
#: run of somewhat under a million.  Runs from this length on never reach it.
LONG_RUN = 100_000
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUNS = re.compile(rf"(?<!{_BLANK}){_BLANK}{{{LONG_RUN},}}")


@lru_cache(maxsize=4)
def encoding(ranks_path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once in each Python process.  It has no
    special tokens, so their strings are ordinary text."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """A function that gives the ids of a text, with runs of blanks of any length."""
    ordinary, whole = encoding(ranks_path).encode_ordinary, encoding(ranks_path, r"\s+").encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return ordinary(text)
        ids, at = [], 0
        for run in _LONG_RUNS.finditer(text):
            # the last blank before a word is split off, as it can belong to the word
            end = run.end() - (run.end() < len(text))
            ids += ordinary(text[at : run.start()]) + whole(text[run.start() : end])
            at = end
        return ids + ordinary(text[at:])

    return encode
