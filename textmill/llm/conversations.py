"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation has an optional system turn first, then pairs of a
user's and an assistant's turn.  Every turn is kept, given another role or
deleted, and empty turns can be inserted.  Blank turns and repeats must go; a
turn that breaks off may stay at a price.  Of all repairs the cheapest is
chosen, among equals the one whose edits come first in ASCII order.

The turns of a conversation stream through a Viterbi search with one survivor
for each state that the repaired conversation can be in.  Survivors share their
edits as a tree of back pointers that counts its references.  As soon as all
survivors descend from one edit, that edit is settled and leaves the tree.  Only unsettled edits
are in memory, however long the conversation is.

Every survivor also has its rank among the others by their complete edits since
their common ancestor.  Each ends with the edit of the same turn, so that none is the
beginning of another, and ranks stay right when edits are added: ties are
decided by all unsettled edits without reading them again.

Turns are ordered by number, those without one first, then by role and text.
Null roles and texts count as one space; a conversation may have a null id.
Repeated rows are repeated turns.  An empty table gives an empty result.  Columns besides
``conv_id``, ``turn``, ``role`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.common import ready_for_python

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn costs that breaks off and stays.
TRUNCATED_COST = 3

#: One inserted and one deleted turn let any survivor go on as any other does.  One that costs
#: more than this above the cheapest can't become the best or equal to it, and is dropped.
CATCH_UP_COST = EDIT_COST[INSERT] + EDIT_COST[DELETE]

NOT_BLANK = r"[^\x20\x09-\x0D]"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"

#: The repaired conversation so far: nothing, a system turn, a user's turn last, an assistant's turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
FINISHED = (START, ASSISTANT)
#: The role that a turn added in each state must have, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Initials of neighbouring turns in a well-formed conversation.
LEGAL_NEIGHBOURS = {"su", "ua", "au"}


@dataclass(slots=True)
class _Edits:
    """The edits at one turn: roles of turns inserted before it, then what happens to it."""

    parent: _Edits | None
    letters: str
    turns: list[tuple[str, str]]
    survivors: int = 0
    children: list[_Edits] = field(default_factory=list)


def _inserted(state: int, most: int) -> Iterator[tuple[int, list[str]]]:
    """The states that up to ``most`` inserted turns lead to, with their roles."""
    roles: list[str] = []
    yield state, roles
    for _ in range(most):
        role, state = NEXT[state]
        roles = [*roles, role]
        yield state, roles


def _moves(initial: str, must_go: bool, truncated: bool) -> list[tuple[int, int, int, str, list[str], str | None]]:
    """All ways to treat a turn: state before, state after, cost, edits, inserted roles and the turn's role.

    The role is empty where the turn keeps its own, and None where the turn is deleted.
    """
    moves = []
    for before in range(4):
        for state, roles in _inserted(before, 2):
            letters, cost = INSERT * len(roles), EDIT_COST[INSERT] * len(roles)
            moves.append((before, state, cost + EDIT_COST[DELETE], letters + DELETE, roles, None))
            if must_go:
                continue
            cost += TRUNCATED_COST * truncated
            role, after = NEXT[state]
            moves.append((before, after, cost + EDIT_COST[REROLE], letters + REROLE, roles, role))
            if initial == role[0] or (initial == "s" and state == START):
                moves.append((before, SYSTEM if initial == "s" else after, cost + EDIT_COST[KEEP], letters + KEEP, roles, ""))
    return moves


_MOVES = {(i, go, cut): _moves(i, go, cut) for i in ("s", "u", "a", "") for go in (False, True) for cut in (False, True)}


class Repair:
    """The search over one conversation's turns; settled edits are handed out as they come."""

    def __init__(self) -> None:
        self.root = _Edits(None, "", [], survivors=1)
        #: For each reachable state: cost, rank among the survivors, and the last edits.
        self.best: dict[int, tuple[int, int, _Edits]] = {START: (0, 0, self.root)}

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> Iterator[_Edits]:
        """Take the next turn; give the edits that are settled now."""
        initial = role[:1]
        moves = _MOVES[initial if initial in ("s", "u", "a") else "", must_go, truncated]
        found: dict[int, tuple] = {}
        for before, after, cost, letters, roles, own in moves:
            if before in self.best:
                so_far, rank, _ = self.best[before]
                way = (so_far + cost, rank, letters, before, roles, own)
                if after not in found or way[:3] < found[after][:3]:
                    found[after] = way
        limit = min(way[0] for way in found.values()) + CATCH_UP_COST
        self._grow({
            state: (*way[:4], [*((r, "") for r in way[4]), *([] if way[5] is None else [(way[5] or role, text)])])
            for state, way in found.items() if way[0] <= limit
        })
        yield from self._settled()

    def finish(self) -> tuple[int, list[_Edits]]:
        """The cost of the cheapest repair, and its edits that were not settled yet."""
        ends = (
            (cost + EDIT_COST[INSERT] * len(roles), rank, INSERT * len(roles), before, [(r, "") for r in roles])
            for before, (cost, rank, _) in self.best.items()
            for state, roles in _inserted(before, 2)
            if state in FINISHED
        )
        cheapest = min(ends, key=lambda way: way[:3])
        self._grow({START: cheapest})
        return cheapest[0], list(self._settled())

    def _grow(self, found: dict[int, tuple]) -> None:
        """Put new survivors in the place of the old ones and drop edits that none descends from."""
        order = sorted(found, key=lambda state: found[state][1:3])
        old = [edits for _, _, edits in self.best.values()]
        best = {}
        for rank, state in enumerate(order):
            cost, _, letters, before, turns = found[state]
            parent = self.best[before][2]
            edits = _Edits(parent, letters, turns, survivors=1)
            parent.children.append(edits)
            best[state] = (cost, rank, edits)
        self.best = best
        for edits in old:
            edits.survivors -= 1
            while not edits.survivors and not edits.children and edits.parent is not None:
                edits.parent.children.remove(edits)
                edits = edits.parent

    def _settled(self) -> Iterator[_Edits]:
        while not self.root.survivors and len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns in order within each partition, with ``fault``: 'blank', 'duplicate', 'truncated' or null.

    All turns of a conversation are in one partition.  One shuffle deals them
    out; finding repeats and the final order only sort within it.
    """
    blank = F.lit(" ")
    turns = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(NOT_BLANK), "blank").when(earlier, "duplicate").when(~F.col("text").rlike(COMPLETE), "truncated")
    )
    return turns.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation's rows, as a stream that may run over several batches."""
    rows = chain.from_iterable(zip(*batch.to_pydict().values(), strict=True) for batch in batches)
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``conv_id, place, role, text``; ``place`` counts from 1."""
    ready_for_python(turns.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            search, place = Repair(), 0

            def edits(rows=rows, search=search) -> Iterator[_Edits]:
                for _, _, role, text, fault in rows:
                    yield from search.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
                yield from search.finish()[1]

            for step in edits():
                for role, text in step.turns:
                    place += 1
                    yield conv_id, place, role, text

    return marked_turns(turns).mapInArrow(lambda batches: _batches(repaired(batches), schema), "conv_id long, place long, role string, text string")


REPORT = {
    "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
    "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
}


def _report(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    """What is wrong with one conversation, and its repair; the rows are read once."""
    search, digest, audit, joint = Repair(), hashlib.sha256(), [], ""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = None
    numbers = illegal = 0
    before = None

    def settle(edits: Iterable[_Edits]) -> None:
        nonlocal joint
        for step in edits:
            audit.append(step.letters)
            for role, text in step.turns:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"

    for _, turn, role, text, fault in rows:
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        if before is not None and before + role[:1] not in LEGAL_NEIGHBOURS:
            illegal += 1
        before = role[:1]
        settle(search.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, rest = search.finish()
    settle(rest)
    gaps = 0 if last is None else last - first + 1 - numbers
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and digest of its repair.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours that can't
    follow each other.  ``audit`` has the initials of all edits in order.
    ``repaired_sha256`` is taken over the lines ``role:text`` of the result.
    """
    ready_for_python(turns.sparkSession)
    schema = pa.schema(list(REPORT.items()))

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_report(conv_id, rows) for conv_id, rows in _conversations(batches)), schema)

    return marked_turns(turns).mapInArrow(
        reports,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
