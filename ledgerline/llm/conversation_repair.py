"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn.  Turns can be kept, given another role, deleted or inserted.  A
weighted grammar in Chomsky normal form describes all such edits: the symbol ``(p, q)``
stands for edited turns that lead from a turn of role ``p`` to one of role ``q``, and is
either one turn with the insertions around it or ``(p, r) (r, q)``.

Spans are parsed bottom-up by their length (CYK).  A cell holds the least cost and edits of
each symbol.  Since any parse of a span can be split at any turn, halves suffice, so a
long conversation takes time in proportion to its length, and its pieces are parsed by
several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

BLANKS = " \t\n\x0b\x0c\r"

#: Roles by initial that may follow each; ``^`` is the start.
FOLLOWS = {"^": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Spans combined in one task at a time.
PIECE = 256
#: Rows in a batch that a task returns.
ROWS = 10_000

#: Least cost and edits by symbol.
Cell = dict[str, tuple[int, str]]
SPAN = "conv_id long, at long, cell map<string, struct<cost: long, audit: string>>"
SPAN_TYPES = pa.schema(
    [("conv_id", pa.int64()), ("at", pa.int64()), ("cell", pa.map_(pa.string(), pa.struct([("cost", pa.int64()), ("audit", pa.string())])))]
)


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans, by the rule ``(p, q) -> (p, r) (r, q)``."""
    found: Cell = {}
    for (one, (cost, audit)), (other, (more, rest)) in product(left.items(), right.items()):
        if one[1] == other[0]:
            value = cost + more, audit + rest
            symbol = one[0] + other[1]
            found[symbol] = min(found.get(symbol, value), value)
    return found


#: Up to two inserted turns lead from any role to any that can come later.
ONE_INSERTED: Cell = {p + q: (INSERT, "I") for p, after in FOLLOWS.items() for q in after if q in ROLES}
INSERTED: Cell = combined(ONE_INSERTED, ONE_INSERTED) | ONE_INSERTED | {p + p: (0, "") for p in FOLLOWS}


@cache
def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, closed under insertions before and after it."""
    edits: Cell = {p + p: (DELETE, "D") for p in FOLLOWS}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        steps = {p + q for p, after in FOLLOWS.items() for q in after}
        edits |= {s: (REROLE + extra, "R") for s in steps if s[1] in ROLES}
        edits |= {s: (extra, "K") for s in steps if s[1] == initial}
    return combined(combined(INSERTED, edits), INSERTED)


def parsed(cells: list[Cell]) -> Cell:
    """The cell of a whole span, from short spans to long ones."""
    while len(cells) > 1:
        cells = [reduce(combined, cells[i : i + 2]) for i in range(0, len(cells), 2)]
    return cells[0]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _pieces(read: Callable[..., Cell]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Combine the spans of each piece; ``read`` makes a span's cell from its columns."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter(0, 1))
        spans = ((conv, piece, list(parsed([read(*r[3:]) for r in rows]).items())) for (conv, piece), rows in groups)
        yield from _batches(((c, p, [(s, {"cost": n, "audit": a}) for s, (n, a) in cell]) for c, p, cell in spans), SPAN_TYPES)

    return pieces


def _stored_cell(cell: list[tuple[str, dict]]) -> Cell:
    return {symbol: (best["cost"], best["audit"]) for symbol, best in cell}


def _by_piece(spans: DataFrame) -> DataFrame:
    """Spans of one piece together and in order, ``at`` counting from 0."""
    piece = spans.select("conv_id", F.floor(F.col("at") / PIECE).alias("piece"), *spans.columns[1:])
    return piece.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "at")


def number_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its place ``at`` in the conversation and its first ``fault``.

    Turns are ordered by ``turn`` (nulls first), then role and text.  ``blank`` texts hold
    nothing but ASCII blanks, a ``duplicate`` repeats the role and text of an earlier turn,
    and a ``truncated`` text doesn't end in ``.``, ``!`` or ``?``.  ``apart`` says whether
    the turn number is another than before, and ``illegal`` whether the role can't follow
    the one before.
    """
    conversation = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("at")
    ending = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    legal = [p + q for p, after in FOLLOWS.items() for q in after if p != "^"]
    before = F.lag("initial").over(conversation)
    return (
        turns.where("conv_id is not null")
        .select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
        )
        .withColumns({"initial": F.substring("role", 1, 1), "digest": F.sha2("text", 256), "ending": ending})
        .withColumns(
            {
                "at": F.row_number().over(conversation).cast("long") - 1,
                "apart": F.col("turn").isNotNull() & ~F.lag("turn").over(conversation).eqNullSafe(F.col("turn")),
                "illegal": before.isNotNull() & ~F.concat(before, "initial").isin(legal),
            }
        )
        .withColumn(
            "fault",
            F.when(F.col("ending") == "", "blank")
            .when(F.row_number().over(same) > 1, "duplicate")
            .when(~F.col("ending").isin(*".!?"), "truncated"),
        )
        .drop("digest", "ending")
    )


def cheapest_edits(numbered: DataFrame) -> DataFrame:
    """``conv_id, cost, audit``: the least cost of a repair, and its edits in order as
    initials (Keep, Rerole, Delete, Insert), the first in ASCII order among equals."""
    longest = numbered.agg(F.max("at")).first()[0] or 0
    spans = _by_piece(numbered.select("conv_id", "at", "initial", "fault")).mapInArrow(_pieces(turn_cell), SPAN)
    while (longest := longest // PIECE) > 0:
        spans = _by_piece(spans).mapInArrow(_pieces(_stored_cell), SPAN)
    best = F.array_min(F.array(*(F.col("cell")[symbol] for symbol in ("^^", "^a"))))
    return spans.select("conv_id", best.alias("best")).select("conv_id", "best.cost", "best.audit")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversation: its place, the place of the turn
    that it was (null if inserted), and its role if that isn't kept."""

    def rows() -> Iterator[tuple]:
        for conv, audit in _rows(batches):
            # only a system turn makes the number odd
            system = (len(audit) - audit.count("D")) % 2
            at = old = 0
            for edit in audit:
                if edit != "D":
                    role = None if edit == "K" else ROLES["ua"[(at - system) % 2]]
                    yield conv, at, None if edit == "I" else old, role
                    at += 1
                old += edit != "I"

    types = [("conv_id", pa.int64()), ("at", pa.int64()), ("old", pa.int64()), ("new_role", pa.string())]
    yield from _batches(rows(), pa.schema(types))


def repaired_turns(numbered: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, at, role, text`` of the repaired conversations; inserted texts are empty."""
    new = edits.select("conv_id", "audit").mapInArrow(_edits, "conv_id long, at long, old long, new_role string")
    old = numbered.select("conv_id", F.col("at").alias("old"), "role", "text")
    return new.join(old, ["conv_id", "old"], "left").select(
        "conv_id", "at", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv, turns in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for _, at, role, text in turns:
                digest.update(f"{chr(10) if at else ''}{role}:{text}".encode())
            yield conv, digest.hexdigest()

    yield from _batches(rows(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, read turn by turn."""
    ordered = turns.select("conv_id", "at", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return ordered.mapInArrow(_digests, "conv_id long, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation and the turns of the repaired ones.

    Reads ``conv_id, turn, role, text``; other columns are ignored.  A null role or text
    counts as one space; rows without ``conv_id`` are left out.  Keeping a turn costs
    nothing, another role (user or assistant) or an inserted turn without text 2, and
    deleting one 3, which blank and duplicate turns require; a truncated turn that stays
    adds 1.

    The report has ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    (neighbours whose roles can't follow each other), ``cost`` and ``audit`` (the edits).
    """
    scratch = Scratch(turns.sparkSession, "repair")
    numbered = scratch.store(number_turns(turns), "numbered")
    edits = scratch.store(cheapest_edits(numbered), "edits")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)) - F.count_if("apart")
    counts = numbered.groupBy("conv_id").agg(gaps.alias("gaps"), *faults, F.count_if("illegal").alias("illegal"))
    return counts.join(edits, "conv_id"), repaired_turns(numbered, edits)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report with a digest of each repaired conversation, for every ``conv_id`` in
    ``conversations``; one without turns has nothing to repair."""
    report, repaired = repair_conversations(turns)
    found = report.join(conversation_digests(repaired), "conv_id", "left")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return (
        ids.join(found, "conv_id", "left")
        .fillna(0)
        .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )
