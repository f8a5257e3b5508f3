"""Byte-pair encoding and decoding as recursive SQL inside each partition.

Every task holds the merge table in an in-process DuckDB database. The
different words of a batch become lists of byte tokens. A recursive query
unnests them to token positions, joins neighbouring tokens with the merge
table, and contracts the leftmost pair of lowest rank in each word until no
pair is left. Decoding joins ids with their bytes and puts them together in
order. Words recur, so each is encoded once a batch.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from jobwatch.llm.batches import by_size, slices

#: Splits a text into the words that are encoded separately, as the rank files expect.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of different words that one recursive query takes, to bound its memory.
QUERY_BYTES = 1_000_000
#: Bytes of a word contracted at a time, since every contraction is a round of the query.
LONG_WORD = 400

#: Positions count from 1. A pair's rank and place make one number, so the smallest is the leftmost of lowest rank.
ENCODE_SQL = """
WITH RECURSIVE state(word, ids) USING KEY (word) AS (
    SELECT word, ids FROM letters
    UNION
    SELECT word, ids[: (best & 4294967295) - 1] || [(best >> 32)::INTEGER] || ids[(best & 4294967295) + 2 :]
    FROM state JOIN (
        SELECT word, min(merged::BIGINT << 32 | place) AS best
        FROM (SELECT word, unnest(ids[: len(ids) - 1]) AS first, unnest(ids[2 :]) AS second, unnest(range(1, len(ids))) AS place FROM state)
        JOIN merges USING (first, second)
        GROUP BY word
    ) USING (word)
)
SELECT word, ids FROM state
"""

DECODE_SQL = """
SELECT word, len(ids), array_to_string(ids, ','), coalesce(bytes, '')
FROM encoded LEFT JOIN (
    SELECT word, string_agg(bytes, '' ORDER BY place) AS bytes
    FROM (SELECT word, unnest(ids) AS id, unnest(range(len(ids))) AS place FROM encoded) JOIN vocabulary USING (id)
    GROUP BY word
) USING (word)
ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines 'base64 rank'."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file) if token}


class BytePairs:
    """Encodes words to ids and ids to bytes by the ranks in a file."""

    def __init__(self, path: str) -> None:
        self.ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.words = regex.compile(WORDS)
        self.known: dict[str, tuple[int, str, bytes]] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        splits = [(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self._table("merges", {"first": pa.int32(), "second": pa.int32(), "merged": pa.int32()}, splits)
        self._table("vocabulary", {"bytes": pa.string(), "id": pa.int32()}, [(token.hex(), rank) for token, rank in self.ranks.items()])
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    def _table(self, name: str, columns: dict[str, pa.DataType], rows: list[tuple]) -> None:
        arrays = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(columns.values())]
        self.db.register("given", pa.table(arrays, names=list(columns)))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _encode(self, words: list[bytes]) -> None:
        """Fill the table ``encoded`` with the ids of each word after all contractions."""
        edges = np.cumsum([0, *map(len, words)], dtype=np.int32)
        letters = pa.ListArray.from_arrays(edges, self.letters[np.frombuffer(b"".join(words), np.uint8)])
        self.db.register("letters", pa.table({"word": pa.array(range(len(words)), pa.int32()), "ids": letters}))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE encoded AS {ENCODE_SQL}")
        self.db.unregister("letters")

    def contract(self, word: bytes) -> list[int]:
        """The ids of one word after all contractions."""
        self._encode([word])
        return self.db.execute("SELECT ids FROM encoded").fetchall()[0][0]

    def _contract_long(self, word: bytes) -> list[int]:
        """The ids of a word too long for a round per contraction.

        Ids are those of the whole word when each two neighbours are what
        their own bytes encode to. So pieces are contracted with some bytes
        that follow, and begin earlier where two of them don't meet.
        """
        ids: list[int] = []
        at = 0
        while at < len(word):
            part = self.contract(word[at : at + LONG_WORD])
            if ids and self.contract(self.tokens[ids[-1]] + self.tokens[part[0]]) != [ids[-1], part[0]]:
                at -= len(self.tokens[ids.pop()])
                continue
            kept = part if at + LONG_WORD >= len(word) else part[: max(1, len(part) * 3 // 4)]
            ids += kept
            at += sum(len(self.tokens[t]) for t in kept)
        return ids

    def round_trip(self, words: list[bytes]) -> list[tuple[int, str, bytes]]:
        """For each word the number of its ids, the ids joined by commas, and the bytes they decode to.

        A word that is a token of its own needs no contraction.
        """
        whole = {k: [self.ranks[w]] if w in self.ranks else self._contract_long(w) for k, w in enumerate(words) if w in self.ranks or len(w) > LONG_WORD}
        self._encode([b"" if k in whole else w for k, w in enumerate(words)])
        if whole:
            self._table("ready", {"word": pa.int32(), "ids": pa.list_(pa.int32())}, list(whole.items()))
            self.db.execute("DELETE FROM encoded WHERE word IN (SELECT word FROM ready); INSERT INTO encoded FROM ready")
        return [(tokens, ids, bytes.fromhex(back)) for _, tokens, ids, back in self.db.execute(DECODE_SQL).fetchall()]

    def digests(self, texts: list[str], most: int = 600_000) -> Iterator[tuple[int, str, str]]:
        """For each text the number of its ids, SHA-256 of the ids joined by commas, and of the decoded bytes.

        Words met are remembered, and forgotten once there are more than ``most``.
        """
        split = [self.words.findall(t) for t in texts]
        if len(self.known) > most:
            self.known = {}
        new = [w.encode() for w in set().union(*split) - self.known.keys()]
        for held in by_size(new, [len(w) for w in new], QUERY_BYTES):
            self.known.update(zip([w.decode() for w in held], self.round_trip(held), strict=True))
        for words in split:
            found = [self.known[w] for w in words]
            ids, back = sha256(",".join([x[1] for x in found]).encode()), sha256(b"".join([x[2] for x in found]))
            yield sum([x[0] for x in found]), ids.hexdigest(), back.hexdigest()


@cache
def _tokenizer(path: str) -> BytePairs:
    """One database for each Python process, kept between tasks."""
    return BytePairs(path)


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), decode the ids, and return digests of both.

    ``ranks`` is the path of a rank file every executor can read. Returns
    doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes). A null or empty text has no ids
    and the digests of nothing. An empty table gives no rows; repeated rows
    and null ids are kept; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _tokenizer(ranks)
        for batch, texts in slices(batches, "text", 2_000_000):
            counts, ids, back = zip(*pairs.digests(texts), strict=True)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": ids, "decoded_sha256": back})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
