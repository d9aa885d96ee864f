"""Repairs the structure of conversations: user and assistant must take turns.

A repaired conversation is empty or consists of pairs of a user and an assistant turn,
before which one system turn may stand.  Edits lead there:

* keep a turn: 0
* give a turn the role user or assistant: 1
* delete a turn: 2; blank and repeated turns must go
* insert a user or assistant turn without text: 5

A turn that stays although its text breaks off costs 5 more.  The initials of the edits
(K, R, D, I) in their order are the audit of a repair.  The cheapest repair is taken, and
of equally cheap ones the one whose audit is least in ASCII order.

The turns are aligned with the row of roles of each length that is possible, by Wagner
and Fischer's table.  Seen from their ends, these rows are parts of one another, so one
table filled from the last turn to the first serves all lengths.  Ukkonen's band keeps
it narrow: a length is left out as soon as it costs more than the incumbent, the cheapest
one that continues with the same role.  The audits of all lengths left are compared.

Spark numbers the turns, finds their faults and applies the edits, turn by turn.  What it
gathers of a conversation for the alignment is one letter a turn, never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"
_ROLES = {"u": "user", "a": "assistant"}


def _stay(letter: str, left: int) -> int | None:
    """Cost of a turn that stays with ``left`` turns to come, itself included; None if it must go."""
    if letter == "-":
        return None
    role = "ua"[left % 2]
    return REROLE * (letter.lower() != role) + TRUNCATED * letter.isupper()


def _narrow(costs: dict[int, int]) -> dict[int, int]:
    """Lengths that cost no more than another one that goes on with the same role, or as empty."""
    best: dict[int, int] = {}
    for left, cost in costs.items():
        kind = left and 1 + left % 2
        best[kind] = min(cost, best.get(kind, cost))
    return {left: cost for left, cost in costs.items() if cost == best[left and 1 + left % 2]}


def _with_insertions(costs: dict[int, int]) -> dict[int, int]:
    for _ in _ROLES:  # a third insertion in a row never pays
        for left, cost in sorted(costs.items()):
            costs[left + 1] = min(cost + INSERT, costs.get(left + 1, cost + INSERT))
    return _narrow(costs)


def _backtrace(letters: str, table: list[dict[int, int]], at: int, left: int) -> str:
    """The least audit that aligns the turns from ``at`` on with the last ``left`` roles."""
    audit = []
    while at < len(letters) or left:
        cost = table[at][left]
        if at < len(letters) and table[at + 1].get(left) == cost - DELETE:
            audit.append("D")
            at += 1
        elif left and table[at].get(left - 1) == cost - INSERT:
            audit.append("I")
            left -= 1
        else:
            audit.append("K" if letters[at].lower() == "ua"[left % 2] else "R")
            at, left = at + 1, left - 1
    return "".join(audit)


@lru_cache(maxsize=10_000)
def align(letters: str) -> tuple[int, str]:
    """Cost and audit of the best repair.

    ``letters`` has one for each turn: the initial of its role (``x`` for any other than
    system, user and assistant), as a capital if its text breaks off, or ``-`` if it must go.
    """
    table = [_with_insertions({0: 0})]
    for letter in reversed(letters):
        after, costs = table[-1], {}
        for left, cost in after.items():
            costs[left] = min(cost + DELETE, costs.get(left, cost + DELETE))
            if (stay := _stay(letter, left + 1)) is not None:
                costs[left + 1] = min(cost + stay, costs.get(left + 1, cost + stay))
        table.append(_with_insertions(costs))
    table.reverse()
    # (cost, turns before a system turn that stays or -1, turns to come)
    starts = [(cost, -1, left) for left, cost in table[0].items() if left % 2 == 0]
    for at, letter in enumerate(letters):
        if letter in "sS":
            stay = at * DELETE + TRUNCATED * letter.isupper()
            starts += [(stay + cost, at, left) for left, cost in table[at + 1].items() if left and left % 2 == 0]
    least = min(starts)[0]
    audits = [
        "D" * at + "K" * (at >= 0) + _backtrace(letters, table, at + 1, left) for cost, at, left in starts if cost == least
    ]
    return least, min(audits)


def edits_of(letters: str, audit: str) -> list[dict]:
    """For each turn of the result: its place, the turn it was (None: inserted) and its new role (None: kept)."""
    found, turn, led = [], 0, False
    for edit in audit:
        led |= edit == "K" and not found and letters[turn] in "sS"
        if edit != "D":
            role = None if edit == "K" else _ROLES["ua"[(len(found) - led) % 2]]
            found.append({"place": len(found), "was": None if edit == "I" else turn, "role": role})
        turn += edit != "I"
    return found


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Adds ``place`` (from 0, by ``turn``, NULL first, then role and text), ``fault``
    (``blank``, ``duplicate`` of an earlier turn's role and text, ``truncated``: no closing
    mark at its end, or NULL), ``illegal`` (its role can't follow the one before) and the
    ``letter`` that :func:`align` takes.  NULL roles and texts count as empty.  Turns without
    ``conv_id`` are one conversation.
    """
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    words = F.rtrim("text", F.lit(WHITE_SPACE))
    repeats = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(conversation.orderBy("place")), initial)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (
        turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .withColumn("place", F.row_number().over(ordered) - 1)
        .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
        .withColumn(
            "fault",
            F.when(words == "", "blank").when(repeats, "duplicate").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"),
        )
        .withColumn("letter", F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNull(), known).otherwise("-"))
    )


_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, letters string"
_EDITS = pa.list_(pa.struct([("place", pa.int32()), ("was", pa.int32()), ("role", pa.string())]))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters = batch["letters"].to_pylist()
        found = [align(x) for x in letters]
        edits = [edits_of(x, audit) for x, (_, audit) in zip(letters, found, strict=True)]
        added = [pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string()), pa.array(edits, _EDITS)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "cost", "audit", "edits"])


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`find_faults`: its faults and the best repair.

    ``gaps`` are the turn numbers missing between the least and the largest; ``edits`` has
    the resulting turns as :func:`edits_of` gives them.
    """
    turn, faults = F.col("turn"), ("blank", "duplicate", "truncated")
    gaps = F.max(turn) - F.min(turn) + 1 - F.size(F.collect_set(turn))
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"])
    rows = marked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in faults],
        F.count_if("illegal").alias("illegal"),
        F.array_join(letters, "").alias("letters"),
    )
    return rows.select(F.col("conv_id").cast("long"), *rows.columns[1:]).mapInArrow(
        _plan, f"{_PLAN}, cost long, audit string, edits array<struct<place: int, was: int, role: string>>"
    )


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the repaired conversations."""
    edits = plans.select("conv_id", F.inline("edits")).withColumnsRenamed({"conv_id": "of", "role": "new_role"})
    turns = marked.select("conv_id", F.col("place").alias("was_at"), "role", "text")
    same = F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("was") == F.col("was_at"))
    return edits.join(turns, same, "left").select(
        F.col("of").alias("conv_id"), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
