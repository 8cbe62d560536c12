"""Conversation repair against all possible edits, on short conversations made up here."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from ledgerline.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, at int, fault string"
INSERTIONS = [("", ""), ("I", "u"), ("I", "a"), ("II", "ua"), ("II", "au")]


def all_edits(turns):
    """The least (cost, audit) by trying every edit of every turn."""
    options = [[(0, "", "")]]
    for initial, fault in turns:
        stays = fault not in ("blank", "duplicate")
        more = fault == "truncated"
        options.append([(3, "D", "")] + [(more, "K", initial), (2 + more, "R", "u"), (2 + more, "R", "a")] * stays)
    found = []
    for edits in product(*options):
        for added in product(INSERTIONS, repeat=len(edits)):
            roles = "".join(e[2] + i[1] for e, i in zip(edits, added, strict=True))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "".join(e[1] + i[0] for e, i in zip(edits, added, strict=True))
                found.append((sum(e[0] for e in edits) + 2 * audit.count("I"), audit))
    return min(found)


def test_parsed_spans_hold_the_cheapest_edits():
    choice = random.Random(1).choice
    for size in (1, 2, 3, 3, 3, 3, 3, 3, 3, 3):
        turns = [(choice("suax"), choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(size)]
        cell = cr.parsed([cr.turn_cell(*t) for t in turns])
        assert min(cell["^^"], cell["^a"]) == all_edits(turns)


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."),
        (2, None, "user", "One."), (2, 4, "user", "Two"), (2, 4, "user", "Two"), (2, 9, "assistant", " \t"),
        (3, 1, None, None), (None, 1, "user", "Left out."),
    ]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    ids = turns.select("conv_id").union(spark.createDataFrame([(4,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in cr.repair_digests(turns, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello.\nassistant:Hi.")),
        2: (4, 1, 1, 1, 2, 9, "KRDD", sha("user:One.\nassistant:Two")),
        3: (0, 1, 0, 0, 0, 3, "D", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_a_long_conversation_is_parsed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(cr, "PIECE", 4)
    choice = random.Random(2).choice
    rows = [(1, i, choice(["system", "user", "assistant"]), f"{i}{choice('.!?x ')}") for i in range(100)]
    report, repaired = cr.repair_conversations(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA))
    cell = cr.parsed([cr.turn_cell(r[2][0], None if r[3][-1] in ".!?" else "truncated") for r in rows])
    (row,) = report.collect()
    assert (row.cost, row.audit) == min(cell["^^"], cell["^a"])
    roles = "".join(r.role[0] for r in repaired.orderBy("at").collect())
    assert re.fullmatch("s?(ua)+", roles)


def test_no_turns(spark):
    report, repaired = cr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and repaired.count() == 0
