"""Near copies against comparing all pairs, on small texts made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerline.llm import near_copies, near_sets
from ledgerline.llm.scratch import Scratch, spark_settings

RANDOM = random.Random(8)
VOCABULARY = ["".join(RANDOM.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]


def text(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies with up to eight changed words, nulls, blanks, short and long texts, repeated ids."""
    base = text(100)
    made = [None, "", " \t", "x", "X\n", "x y", "é", base, base.upper(), base.replace(" ", "\n"), text(9000)]
    for _ in range(80):
        words = base.split()
        for _ in range(RANDOM.choice([0, 1, 1, 2, 3, 5, 8])):
            words[RANDOM.randrange(100)] = RANDOM.choice(VOCABULARY)
        made.append(" ".join(words))
    made += [text(n) for n in range(1, 12)]
    return [*enumerate(made), (0, base), (5, base), (5, base)]


def groups_of(rows):
    """Each id's group, by comparing every two texts."""
    sets = []
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((i, {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()))
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return sorted((i, len(s), group[i], group[i] == i) for i, s in sets)


@pytest.mark.parametrize("parts", [False, True])
def test_near_copies(spark, rows, monkeypatch, parts):
    if parts:
        monkeypatch.setattr(near_sets, "LIST_PART", 10)
        monkeypatch.setattr(near_sets, "GROUP_PART", 1500)
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, key string, n int, parts int")
    assert sorted(tuple(r) for r in near_copies.near_copies(docs).collect()) == groups_of(rows)


def test_no_documents_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, None), (3, "a b c d")], "doc_id long, text string")
    got = {tuple(r) for r in near_copies.near_copies(docs).collect()}
    assert got == {(None, 2, None, True), (None, 0, None, True), (3, 2, 3, True)}
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_texts_outside_the_groups_are_not_shuffled(spark, rows, monkeypatch):
    plans, store = {}, Scratch.store

    def planned(self, df, name, *settings):
        with spark_settings(spark, *settings or [{}]):
            plans[name] = df.select("*")._jdf.queryExecution().optimizedPlan().toString()
        return store(self, df, name, *settings)

    monkeypatch.setattr(Scratch, "store", planned)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stored = Scratch(spark, "texts").store(docs, "texts")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = sorted(tuple(r) for r in near_copies.near_copies(stored).collect())
    assert "might_contain" in plans["similar"]
    assert found == groups_of(rows)


def test_signatures_within_the_distance_share_a_key():
    random = np.random.default_rng(5)
    values = random.integers(0, 1 << 63, (200, near_copies.CHUNKS * near_copies.CHUNK)).astype(np.uint64)
    distance = near_copies.CHUNKS * (near_copies.ERRORS + 1) - 1
    other = values.copy()
    for row in other:
        row[random.choice(len(row), distance, replace=False)] ^= np.uint64(1 << 50)
    keys = zip(near_copies.index_keys(values), near_copies.index_keys(other), strict=True)
    assert all(set(a.tolist()) & set(b.tolist()) for a, b in keys)
