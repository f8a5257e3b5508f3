"""Repairing conversations whose turns are missing, repeated, cut off or in the wrong role.

A sound conversation has one optional system turn, then user and assistant in
turn. The cheapest edits to that form are a shortest path through a lattice:
a node is how many turns are done and whose turn is next, an edge keeps,
re-roles or deletes a turn or inserts an empty one. Two searches, from the
start forward and from the end back, meet in the middle; every crossing of
equal cost is finished, and the path whose edits read least is taken.

Long conversations are cut into blocks. Each block's cheapest edits between
all states are found alone and then joined, so the work grows with the length.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What keeping a turn costs more if its text is cut off.
CUT_OFF = 1
#: By what came last ("" at the start): the role initials that may follow.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What a conversation may end with.
ENDS = {"", "a"}
ROLES = {"u": "user", "a": "assistant"}
#: Adjacent role initials of a sound conversation.
SOUND = {"su", "ua", "au"}
WHITE = " \t\n\v\f\r"
#: Turns whose edits are searched at once.
BLOCK = 1000
#: Bytes of one conversation's turns held in memory; more go to the task's own temporary file until it is done.
HELD = 8_000_000


class Turn(NamedTuple):
    """What the search knows of a turn: its role's initial and its fault (blank, duplicate, truncated or none)."""

    initial: str
    fault: str | None


Node = tuple[int, str]
Edits = tuple[int, str]


#: By what came last: the initial of the user or assistant turn that may follow, and the reverse.
ADDED = {last: may[-1] for last, may in NEXT.items()}
BEFORE = {initial: [last for last in NEXT if ADDED[last] == initial] for initial in NEXT}


def _edits(turn: Turn) -> tuple[int | None, int | None]:
    """What keeping and re-roling ``turn`` cost; none if it must go."""
    if turn.fault in ("blank", "duplicate"):
        return None, None
    more = CUT_OFF if turn.fault else 0
    return COST[KEEP] + more, COST[REROLE] + more


def _forward(turns: list[Turn], node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edit, cost and next node of every edge from ``node``."""
    done, last = node
    yield INSERT, COST[INSERT], (done, ADDED[last])
    if done == len(turns):
        return
    initial, (kept, changed) = turns[done].initial, _edits(turns[done])
    yield DELETE, COST[DELETE], (done + 1, last)
    if kept is not None:
        if initial and initial in NEXT[last]:
            yield KEEP, kept, (done + 1, initial)
        yield REROLE, changed, (done + 1, ADDED[last])


def _backward(turns: list[Turn], node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edit, cost and node before of every edge to ``node``."""
    done, now = node
    for last in BEFORE[now]:
        yield INSERT, COST[INSERT], (done, last)
    if not done:
        return
    initial, (kept, changed) = turns[done - 1].initial, _edits(turns[done - 1])
    yield DELETE, COST[DELETE], (done - 1, now)
    if kept is not None:
        if initial and initial == now:
            for last in NEXT:
                if initial in NEXT[last]:
                    yield KEEP, kept, (done - 1, last)
        for last in BEFORE[now]:
            yield REROLE, changed, (done - 1, last)


def cheapest(turns: list[Turn], first: str, ends: set[str]) -> Edits | None:
    """Least cost and, among its paths, the least edits from state ``first`` to one of ``ends``, by two searches that meet.

    Both searches settle nodes by cost, and nodes of equal cost in the order
    of the conversation, so a settled node's edits are final. A path's cost is
    known once one search settles a node next to one that the other settled.
    """
    starts = [{(0, first): (0, "")}, {(len(turns), e): (0, "") for e in ends}]
    heaps = [[(0, side * -node[0], node) for node in found] for side, found in enumerate(starts)]
    settled: list[dict[Node, Edits]] = [{}, {}]
    best = min((starts[1][n] for n in starts[0] if n in starts[1]), default=None)
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        _, _, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        cost, edits = settled[side][node] = starts[side][node]
        for edit, more, other in (_backward if side else _forward)(turns, node):
            found = cost + more, edit + edits if side else edits + edit
            if other in settled[1 - side]:
                rest = settled[1 - side][other]
                whole = found[0] + rest[0], rest[1] + found[1] if side else found[1] + rest[1]
                best = whole if best is None else min(best, whole)
            if other not in settled[side] and (other not in starts[side] or found < starts[side][other]):
                starts[side][other] = found
                heapq.heappush(heaps[side], (found[0], -other[0] if side else other[0], other))
    return best


def _between(turns: list[Turn]) -> dict[tuple[str, str], Edits]:
    """The cheapest edits between all states, of halves joined if there are many turns."""
    if len(turns) <= BLOCK:
        found = {(a, b): cheapest(turns, a, {b}) for a in NEXT for b in NEXT}
        return {k: v for k, v in found.items() if v is not None}
    half = len(turns) // 2
    left, right = _between(turns[:half]), _between(turns[half:])
    joined: dict[tuple[str, str], Edits] = {}
    for (a, b), (cost, edits) in left.items():
        for c in NEXT:
            if (b, c) in right:
                whole = cost + right[b, c][0], edits + right[b, c][1]
                joined[a, c] = min(joined.get((a, c), whole), whole)
    return joined


def plan_repair(turns: list[Turn]) -> Edits:
    """Cost and edits, one letter each, of the cheapest repair; of equally cheap ones the first in ASCII order."""
    if len(turns) <= BLOCK:
        return cheapest(turns, "", ENDS)
    found = _between(turns)
    return min(found["", e] for e in ENDS if ("", e) in found)


@dataclass
class Conversation:
    """The turns of one conversation as they arrive, in order."""

    turns: list[Turn] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    numbers: list[int] = field(default_factory=lambda: [0, 0, 0])  # distinct, first, last
    rows: SpooledTemporaryFile = field(default_factory=lambda: SpooledTemporaryFile(HELD))

    def add(self, number: int | None, role: str, text: str) -> None:
        said = text.strip(WHITE)
        told = hashlib.blake2b(f"{len(role)} {role}{text}".encode(errors="surrogatepass"), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if told in self.seen else None if said[-1] in ".!?" else "truncated"
        self.seen.add(told)
        self.turns.append(Turn(role[:1], fault))
        if number is not None and (not self.numbers[0] or number != self.numbers[2]):
            self.numbers = [self.numbers[0] + 1, self.numbers[1] if self.numbers[0] else number, number]
        pickle.dump((number, role, text), self.rows)

    def gaps(self) -> int:
        """How many turn numbers lack between the first and the last."""
        distinct, first, last = self.numbers
        return last - first + 1 - distinct if distinct else 0

    def repaired(self, edits: str) -> Iterator[tuple[str, int | None, str | None, str | None]]:
        """Edit, turn number, role and text after every edit; a deleted turn has neither role nor text."""
        self.rows.seek(0)
        last = ""
        for edit in edits:
            number, role, text = (None, None, "") if edit == INSERT else pickle.load(self.rows)
            if edit == DELETE:
                yield edit, number, None, None
                continue
            last = role[:1] if edit == KEEP else ADDED[last]
            yield edit, number, role if edit == KEEP else ROLES[last], text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Conversation]]:
    """Each conversation of rows that come in order."""
    now, held = None, None
    for batch in batches:
        for conv_id, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True):
            if held is None or conv_id != now:
                if held is not None:
                    yield now, held
                now, held = conv_id, Conversation()
            held.add(*row)
    if held is not None:
        yield now, held


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, their turns in order."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _rows(found: Iterator[tuple], schema: pa.Schema, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Batches of rows whose texts, in the last column, make up about ``most`` characters."""
    held, size = [], 0
    for row in found:
        held.append(row)
        size += 100 + len(row[-1] or "")
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair conversations (conv_id, turn, role, text), and the turns after them.

    Returns conv_id, place (from 1), edit (K keep, R re-role, D delete, I
    insert), turn, role and text; a deleted turn has neither role nor text, an
    inserted one has no turn and an empty text. Turns are taken by number,
    without one first, those of equal number by role and text. Turns that are
    blank or repeat an earlier one (role and text) are always deleted.

    A null role or text counts as empty, a null conv_id is a conversation.
    Other columns are left out, and an empty table gives no rows. A
    conversation is read by one task, which holds a few bytes a turn in
    memory and the texts, if they are many, in a temporary file.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = ((conv_id, k, *row) for conv_id, held in _conversations(batches) for k, row in enumerate(held.repaired(plan_repair(held.turns)[1]), 1))
        yield from _rows(made, schema)

    return _in_order(turns).mapInArrow(run, "conv_id long, place long, edit string, turn long, role string, text string")


def _digest(held: Conversation, edits: str) -> str:
    """SHA-256 of the repaired turns as ``role:text`` lines."""
    found, mark = hashlib.sha256(), ""
    for _, _, role, text in held.repaired(edits):
        if role is not None:
            found.update(f"{mark}{role}:{text}".encode())
            mark = "\n"
    return found.hexdigest()


def repair_reports(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how :func:`repair_turns` repairs it: one row each.

    Returns conv_id, gaps (turn numbers that lack), blank, duplicate and
    truncated (turns by their first fault), illegal (neighbours whose roles
    can't follow each other), cost, repaired_sha256 (of the repaired turns, a
    ``role:text`` line each) and audit (the edits' letters in order). Odd rows
    count as :func:`repair_turns` says.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("repaired_sha256", pa.string()), ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, held in _conversations(batches):
                cost, audit = plan_repair(held.turns)
                faults = [t.fault for t in held.turns]
                illegal = sum(a.initial + b.initial not in SOUND for a, b in zip(held.turns, held.turns[1:], strict=False))
                yield conv_id, held.gaps(), *map(faults.count, counts[1:4]), illegal, cost, _digest(held, audit), audit

        yield from _rows(reports(), schema)

    return _in_order(turns).mapInArrow(run, "conv_id long, " + "".join(f"{c} long, " for c in counts) + "repaired_sha256 string, audit string")
