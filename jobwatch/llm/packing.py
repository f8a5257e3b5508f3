"""Packing documents into training sequences of a fixed number of tokens.

Bounded-space online best fit: a task keeps a fixed number of open
sequences, found through a bitset keyed by free space. A piece goes where it
leaves least room; when no open sequence has room and all places are taken,
the fullest is closed. What is still open at the end of a task is packed
again, longest first, together with what other tasks left open, so that
splitting the input over many tasks costs no half-empty sequences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.batches import materialize, slices
from jobwatch.llm.byte_level import ByteLevelEncoder

#: Tokens a task of the second packing gets: a few MB of ids.
TOKENS_PER_TASK = 4_000_000
SECOND = 1 << 62

SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


class OpenSequences:
    """At most ``places`` open sequences of ``capacity`` tokens; closed ones go to ``close``."""

    def __init__(self, capacity: int, places: int, close: Callable[[list], None]) -> None:
        self.capacity, self.places, self.close = capacity, places, close
        self.free = 0  # bit f: some open sequence has room for exactly f tokens
        self.open: dict[int, list[list]] = {}
        self.count = 0

    def _take(self, room: int) -> list:
        held = self.open[room].pop()
        if not self.open[room]:
            self.free ^= 1 << room
        self.count -= 1
        return held

    def add(self, item: object, length: int) -> None:
        """Put an item of ``length`` tokens into the open sequence that it fills best."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            held = self._take(room)
        else:
            if self.count == self.places:
                self.close(self._take((self.free & -self.free).bit_length() - 1))
            room, held = self.capacity, []
        held.append(item)
        room -= length
        if room == 0:
            self.close(held)
            return
        self.free |= 1 << room
        self.open.setdefault(room, []).append(held)
        self.count += 1

    def rest(self) -> Iterator[list]:
        """The sequences still open."""
        for held in self.open.values():
            yield from held


class _Rows:
    """Collects placed pieces and hands them out as Arrow batches of a few MB."""

    def __init__(self, first_id: int) -> None:
        self.next_id, self.rows, self.tokens = first_id, [], 0

    def close(self, pieces: list) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[3]
        self.tokens += offset
        self.next_id += 1

    def leave(self, pieces: list) -> None:
        for piece in pieces:
            self.rows.append((*piece, None, None))
            self.tokens += piece[3]

    def ready(self, least: int = 1_000_000) -> Iterator[pa.RecordBatch]:
        if self.rows and self.tokens >= least:
            columns = zip(*self.rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)
            self.rows, self.tokens = [], 0


def pieces_of(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[tuple]:
    """A document's pieces of at most ``capacity`` tokens; only the first may be shorter."""
    total = len(ids) // 4
    first = total % capacity or capacity
    bounds = [0, *range(first, total + 1, capacity)]
    for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        yield doc_id, k, a, b - a, ids[4 * a : 4 * b]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    places: int = 512,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file every executor
    can read. Each document is its ids followed by ``end_id``; longer ones
    are cut into full pieces, of which the first may be shorter. Returns a
    row per piece: doc_id, piece, start (tokens of the document before it),
    length, ids (unsigned 32-bit little-endian), sequence_id and offset.

    A null or empty text is the end id alone. A null doc_id is kept. An
    empty table gives no rows. Equal texts are packed each on its own;
    ``docs`` may have further columns of any name, which are left out.
    """
    end = end_id.to_bytes(4, "little")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(tokenizer)
        rows = _Rows(TaskContext.get().partitionId() << 32)
        bins = OpenSequences(capacity, places, rows.close)
        for batch, texts in slices(batches, "text", 2_000_000):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                for piece in pieces_of(doc_id, encoder.encode(text) + end, capacity):
                    bins.add(piece, piece[3])
            yield from rows.ready()
        for held in bins.rest():
            rows.leave(held)
            yield from rows.ready()
        yield from rows.ready(0)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _Rows(SECOND | TaskContext.get().partitionId() << 32)
        bins = OpenSequences(capacity, max(places, 2 * TOKENS_PER_TASK // capacity), rows.close)  # the longest come first and wait for the shortest
        for batch in batches:
            columns = [batch.column(f.name).to_pylist() for f in list(_ARROW)[:5]]
            for piece in zip(*columns, strict=True):
                bins.add(piece, piece[3])
            yield from rows.ready()
        for held in bins.rest():
            rows.close(held)
            yield from rows.ready()
        yield from rows.ready(0)

    placed = materialize(docs.select("doc_id", "text").mapInArrow(first, SCHEMA), "packing")
    left = placed.where("sequence_id IS NULL").drop("sequence_id", "offset")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    again = left.repartition(max(1, math.ceil(tokens / TOKENS_PER_TASK))).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return placed.where("sequence_id IS NOT NULL").union(again.mapInArrow(second, SCHEMA))
