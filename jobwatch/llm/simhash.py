"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint is the bitwise majority of its word shingles'
hashes. The 64 bits are split into blocks, a few more than bits may differ,
so two close fingerprints agree in all but ``max_distance`` blocks whichever
bits differ (pigeonhole). Fingerprints are joined on every such choice of
blocks and the pairs verified by their Hamming distance. Equal fingerprints
count once, so large groups of exact copies make no pairs.

Where many different fingerprints share their blocks (a large group of near
copies), pairs would grow with the square of the group. There, fingerprints
meet at the values half-way between them instead: each is listed under all
values within half the distance, and everything listed under one value is
linked to one member. That finds the same groups with work in proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobwatch.llm.batches import materialize, slices, spare_name
from jobwatch.llm.components import connected_components

SEED = 42
#: Words hashed at a time, to bound memory.
PART = 200_000


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of ``text``; zero without any word."""
    words = text.encode().lower().split()  # of bytes: only A-Z and ASCII white space
    if not words:
        return 0
    size = min(shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for a in range(0, total, PART):
        held = words[a : a + PART + size - 1]
        grams = zip(*(held[k:] for k in range(size)), strict=False)
        hashes = np.fromiter((xxh64_intdigest(b" ".join(g), SEED) for g in grams), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the signed 64-bit fingerprint of every document (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", 4_000_000):
            values = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), values], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(free: list[int], most: int) -> list[int]:
    """All masks of at most ``most`` of the bits in ``free``."""
    return [_signed(sum(1 << b for b in c)) for n in range(most + 1) for c in combinations(free, n)]


def links(classes: DataFrame, max_distance: int, blocks: int, crowd: int) -> DataFrame:
    """Pairs (a, b) of nodes that connect all fingerprints within ``max_distance`` bits.

    ``classes`` has one row per different fingerprint: node and bits.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [list(range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    chosen = list(combinations(range(blocks), blocks - max_distance))
    keep = [sum(1 << b for k in c for b in parts[k]) for c in chosen]
    free = [[b for k, part in enumerate(parts) if k not in c for b in part] for c in chosen]
    keys = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("shared")) for k, m in enumerate(keep)))
    keyed = classes.select("node", "bits", F.inline(keys))
    sizes = keyed.groupBy("choice", "shared").agg(F.count("*").alias("size")).where("size > 1")
    met = materialize(keyed.join(sizes, ["choice", "shared"]), "simhash-blocks")

    few = met.where(F.col("size") <= crowd)
    left, right = few.select("choice", "shared", F.col("node").alias("a"), F.col("bits").alias("x")), few.select("choice", "shared", F.col("node").alias("b"), F.col("bits").alias("y"))
    pairs = left.join(right, ["choice", "shared"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_distance))

    far, near = (max_distance + 1) // 2, max_distance // 2
    masks = F.array(*(F.array(*map(F.lit, _flips(f, far))) for f in free))
    flipped = met.where(F.col("size") > crowd).select("choice", "node", "bits", F.explode(F.element_at(masks, F.col("choice") + 1)).alias("mask"))
    listed = flipped.select(F.col("bits").bitwiseXOR(F.col("mask")).alias("value"), "node", (F.bit_count("mask") <= near).alias("near")).distinct()
    hubs = listed.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("node"))).alias("a"), F.count("*").alias("size")).where("size > 1 AND a IS NOT NULL")
    stars = listed.join(hubs, "value").where("a <> node").select("a", F.col("node").alias("b"))
    return pairs.select("a", "b").union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, blocks: int = 5, crowd: int = 32) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked by at most ``max_distance`` bits.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Shingles of ``shingle`` words count as often as they occur; a shorter
    text is one shingle. Returns doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id reachable over links.

    Texts without words (null, empty, blank) have fingerprint zero and are
    linked like any other. Repeated rows stay repeated; a null doc_id never
    names a group unless its group has no other. An empty table gives no
    rows; other columns are left out.
    """
    found = materialize(fingerprints(docs, shingle), "simhash")
    classes = materialize(found.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash-classes")
    groups = connected_components(links(classes.where("node IS NOT NULL"), max_distance, blocks, crowd))
    named = classes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return found.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, that with the smallest doc_id.

    Rows are grouped by numbers of their own, so copies that share a doc_id
    or have none go too, and different texts under one doc_id stay. A row
    without doc_id stays only if its whole group has none.
    """
    row = spare_name(docs, "row")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    grouped = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = rows.select(row, "doc_id").join(grouped, row).groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{row}")
    copies = grouped.select(row).join(first, row, "left_anti")
    return rows.join(copies, row, "left_anti").select(*docs.columns)
