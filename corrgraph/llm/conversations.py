"""Repair of conversations whose turns are missing, blank, repeated, cut short or in the wrong role.

A sound conversation is empty, or has turns of a user and an assistant in turn, the user
first and the assistant last, perhaps after one of the system. The repair is the
cheapest list of edits that leads there: Keep a turn, Delete it, give it another role
(Rerole), or Insert an empty one.

Turns are repartitioned by conversation and sorted, and each task streams through its
conversations. The state of the search is tiny: for each kind of last turn the cost so far and how its
edits compare with the others'. It is carried from batch to batch. Each turn leaves one
byte for each state, from which the edits are read back at the end. What a conversation has to
keep, these bytes and its turns, goes to the task's scratch file when it grows.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # the last turn so far
AFTER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # what an inserted or relabelled turn becomes
ROLE = {USER: "user", ASSISTANT: "assistant"}
TO_END = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to insert at the end
HELD_BYTES = 16 << 20
HELD_TURNS = 1 << 20  # turns whose bytes are read back at once
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
TURNS = "conv_id long, place long, edit string, role string, text string"


@functools.cache
def step(costs: tuple, ranks: tuple, kind: str, fault: str) -> tuple[int, tuple, tuple, bytes]:
    """The search over one turn: ``(cost of the cheapest, costs above it, ranks, one byte for each state)``.

    ``kind`` is the first letter of the turn's role. ``ranks`` order the states' edits so far as text. No list of edits
    that ends with a turn's own edit begins another of as many turns, so later edits never change that order.
    A byte holds the state before, the number of turns inserted before this one, and the edit.
    """
    best: dict[int, tuple] = {}
    for before, cost in enumerate(costs):
        if cost is None:
            continue
        options = [(before, cost + DELETE, "D", 0)]
        at = before
        for n in range(0 if fault in ("blank", "duplicate") else 3):
            spent = cost + n * INSERT + (CUT_SHORT if fault == "truncated" else 0)
            due = AFTER[at]
            if kind == ROLE[due][0]:
                options.append((due, spent, "I" * n + "K", n))
            if kind == "s" and at == NOTHING:
                options.append((SYSTEM, spent, "K", 0))
            options.append((due, spent + RELABEL, "I" * n + "R", n))
            at = due
        for after, spent, edits, n in options:
            found = (spent, ranks[before], edits, before << 4 | n << 2 | "KRD".index(edits[-1]))
            best[after] = min(best.get(after, found), found)
    least = min(b[0] for b in best.values())
    order = sorted(best, key=lambda s: best[s][1:3])
    return (
        least, tuple(best[s][0] - least if s in best else None for s in range(4)),
        tuple(order.index(s) if s in best else None for s in range(4)), bytes(best[s][3] if s in best else 0 for s in range(4)),
    )


class Held:
    """What one conversation has to keep until its end: four bytes for each turn, and the turns, on disk when large."""

    def __init__(self):
        self.bytes, self.turns, self.size, self.n = tempfile.SpooledTemporaryFile(HELD_BYTES), [], 0, 0
        self.file = None

    def add(self, choices: bytes, role: str, text: str) -> None:
        self.bytes.write(choices)
        self.turns.append((role, text))
        self.n += 1
        self.size += len(text) + 100
        if self.size > HELD_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            pickle.dump(self.turns, self.file)
            self.turns, self.size = [], 0

    def choose(self, state: int) -> None:
        """Reads the bytes from the last turn to the first, and leaves the chosen one in front of each four."""
        block = HELD_TURNS
        for start in range((self.n - 1) // block * block, -1, -block):
            self.bytes.seek(4 * start)
            choices = bytearray(self.bytes.read(4 * min(block, self.n - start)))
            for at in range(len(choices) - 4, -4, -4):
                choices[at] = choice = choices[at + state]
                state = choice >> 4
            self.bytes.seek(4 * start)
            self.bytes.write(choices)

    def edits(self) -> Iterator[int]:
        self.bytes.seek(0)
        while part := self.bytes.read(4 * HELD_TURNS):
            yield from part[::4]

    def all_turns(self) -> Iterator[tuple[str, str]]:
        if self.file:
            end = self.file.tell()
            self.file.seek(0)
            while self.file.tell() < end:
                yield from pickle.load(self.file)
        yield from self.turns


class Conversation:
    """Reads a conversation turn by turn, then tells its faults, its cost and its edits."""

    def __init__(self):
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.illegal = self.turns = self.cost = 0
        self.first = self.last = self.kind = None
        self.costs, self.ranks, self.held = (0, None, None, None), (0, None, None, None), Held()

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if fault:
            self.counts[fault] += 1
        kind = role[:1]
        self.illegal += self.kind is not None and self.kind + kind not in ("su", "ua", "au")
        self.kind = kind
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        least, self.costs, self.ranks, choices = step(self.costs, self.ranks, kind, fault)
        self.cost += least
        self.held.add(choices, role, text)

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """``(edit, role, text)`` of every turn kept, deleted or inserted, in order; call it once, after the last turn."""
        ends = [(c + TO_END[s] * INSERT, self.ranks[s], "I" * TO_END[s], s) for s, c in enumerate(self.costs) if c is not None]
        spent, _, _, state = min(ends)
        self.cost += spent
        missing = TO_END[state]
        self.held.choose(state)
        at = NOTHING
        for choice, (role, text) in zip(self.held.edits(), self.held.all_turns()):
            for _ in range(choice >> 2 & 3):
                at = AFTER[at]
                yield "I", ROLE[at], ""
            edit = "KRD"[choice & 3]
            if edit != "D":
                at = SYSTEM if edit == "K" and role[:1] == "s" else AFTER[at]
            yield edit, ROLE[at] if edit == "R" else role, text
        for _ in range(missing):
            at = AFTER[at]
            yield "I", ROLE[at], ""


def _conversations(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[int | None, Conversation]]:
    """The task's conversations, each once all its turns were read; they may reach over many batches."""
    rows = (row for batch in batches for row in zip(*[batch[c].array for c in ("conv_id", "turn", "role", "text", "fault")]))
    whole = lambda x: None if pd.isna(x) else int(x)
    for conv_id, turns in groupby(rows, key=lambda row: whole(row[0])):
        found = Conversation()
        for _, turn, role, text, fault in turns:
            found.add(whole(turn), role, text, fault)
        yield conv_id, found


def _fault(text: Column) -> Column:
    """The first of ``blank``, ``duplicate`` (given by ``copy``) and ``truncated`` that holds, or an empty text."""
    bare = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")


def _streamed(turns: DataFrame) -> DataFrame:
    """The turns with their faults, each conversation whole in one task and in order."""
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.repartition("conv_id").withColumn("copy", F.row_number().over(seen))
    order = ["conv_id", "turn", "role", "text", "copy"]
    return marked.withColumn("fault", _fault(F.col("text"))).sortWithinPartitions(*order).drop("copy")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` ``(conv_id, turn, role, text)``; see ``REPORT``.

    ``gaps`` counts numbers missing between the first and the last ``turn``. ``blank``, ``duplicate`` (role and text
    of an earlier turn) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end) count turns by their first fault, ``illegal`` neighbours
    whose roles don't follow each other. Relabelling a turn costs 1, deleting it 2, as blank and duplicate turns must be, and
    inserting one 5; a truncated turn that stays costs 5. ``audit`` has the first letters of the cheapest edits, of equal ones the
    first as text. ``repaired_sha256`` is that of the lines ``role:text`` after the repair.

    Turns come in the order of ``turn``, nulls first, then of role and text. A null role or text is an empty
    one, a null ``conv_id`` a conversation of its own. An empty table gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = []
        for conv_id, found in _conversations(batches):
            digest, audit, between = hashlib.sha256(), [], ""
            for edit, role, text in found.repaired():
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            gaps = 0 if found.first is None else found.last - found.first + 1 - found.turns
            done.append((conv_id, gaps, *found.counts.values(), found.illegal, found.cost, "".join(audit), digest.hexdigest()))
            if len(done) == 10_000:
                yield _frame(done, REPORT)
                done = []
        yield _frame(done, REPORT)

    return _streamed(turns).mapInPandas(run, REPORT)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row for each turn: ``(conv_id, place, edit, role, text)``, ``place`` from 0.

    The edits are those of :func:`repair_reports`; deleted turns are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, size = [], 0
        for conv_id, found in _conversations(batches):
            left = (turn for turn in found.repaired() if turn[0] != "D")
            for place, turn in enumerate(left):
                done.append((conv_id, place, *turn))
                size += len(turn[2]) + 100
                if size > HELD_BYTES:
                    yield _frame(done, TURNS)
                    done, size = [], 0
        yield _frame(done, TURNS)

    return _streamed(turns).mapInPandas(run, TURNS)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
