"""Finding hard negatives: vectors of another label that score almost as high as an anchor's positives.

Candidates get one more component, so that all have the same length. Their
distance to an anchor then tells their inner product with it: the nearer, the
larger. A cover tree holds the candidates of a shard: every node has a centre
and a covering radius, which bound the products of everything below it. An
anchor asks for the best products inside windows of scores. Nodes are visited
best bound first; those outside every window, or below what was found, are
skipped with all they hold, and what leaves hold is multiplied exactly.

Vectors are dealt over shards by the nearest of some sampled ones. These
centres bound products like nodes do, so an anchor is sent only to shards that
may hold an answer, and products with the sampled vectors say from the start
what an answer has to reach.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.batches import materialize
from jobwatch.llm.shards import Best, usable

#: Stands for no lower or no upper end of a window.
LEAST, MOST = -(2**62), 2**62
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53
#: Share of the largest possible product that rounding may cost a bound.
SLACK = 1e-7
#: Anchors that meet a tree at once, to bound memory.
BLOCK = 500
#: Sampled vectors; each shard has one of them as its centre.
SAMPLE = 1000


def multiplied(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers held as floats."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    kind = np.float64 if largest < EXACT else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def product_bounds(queries: np.ndarray, centres: np.ndarray, radius: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest products of ``queries`` with vectors within ``radius`` of ``centres``.

    Distances count the component that gives all vectors ``length``.
    """
    both = (queries**2).sum(1)[:, None] + length**2
    distance = np.sqrt(np.maximum(both - 2 * queries @ centres.T, 0))
    far, near = distance + radius, np.maximum(distance - radius, 0)
    return (both - far**2) / 2 - SLACK * both, (both - near**2) / 2 + SLACK * both


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """``vectors`` with the component that gives all of them ``length``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))])


@dataclass
class Node:
    """Centres, covering radii and what is below each: another node or the places of vectors."""

    centres: np.ndarray
    radius: np.ndarray
    below: list[Node | np.ndarray]


class CoverTree:
    """The vectors of a shard, with their labels; ``search`` finds the best products inside windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = 128, fan: int = 16) -> None:
        order = np.random.default_rng(0).permutation(len(ids))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.length = float(np.sqrt((vectors**2).sum(1).max()))
        self.points = _lengthened(self.vectors, self.length)
        self.leaf, self.fan = leaf, fan
        self.root = self._split(np.arange(len(ids)), np.inf)
        del self.points

    def _split(self, rows: np.ndarray, radius: float) -> Node:
        """Centres more than half the radius apart, up to ``fan``, and below each the rows nearest to it."""
        near, nearest, chosen = np.full(len(rows), np.inf), np.zeros(len(rows), int), []
        while len(chosen) < self.fan:
            if len(chosen) == 1:
                radius = min(radius, near.max())
            far = np.nonzero(near > radius / 2)[0] if chosen else np.zeros(1, int)
            if not len(far):
                break
            distance = np.sqrt(((self.points[rows] - self.points[rows[far[0]]]) ** 2).sum(1))
            nearest[distance < near] = len(chosen)
            near = np.minimum(near, distance)
            chosen.append(rows[far[0]])
        groups = [rows[nearest == k] for k in range(len(chosen))]
        if len(groups) == 1 and len(rows) > self.leaf:  # many equal vectors
            groups = np.array_split(rows, math.ceil(len(rows) / self.leaf))
            chosen, nearest = chosen * len(groups), np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        covering = np.array([near[nearest == k].max() for k in range(len(groups))])
        below = [g if len(g) <= self.leaf else self._split(g, r) for g, r in zip(groups, covering, strict=True)]
        return Node(self.vectors[chosen], covering, below)

    def search(self, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> Best:
        """For each query and window (a column of ``low`` and ``high``) the ``k`` best products inside it.

        ``same`` asks for vectors of the query's own label, otherwise for
        those of other labels. The result has a row per query and window.
        """
        windows = low.shape[1]
        best = Best(np.repeat(ids, windows), k, np.int64)
        need = low.copy()  # of each window: what a product has to reach
        waiting: list[tuple[float, int, np.ndarray, np.ndarray, Node | np.ndarray]] = []
        count = 0

        def wait(asked: np.ndarray, node: Node) -> None:
            nonlocal count
            least, most = product_bounds(queries[asked], node.centres, node.radius, self.length)
            for column, below in enumerate(node.below):
                bounds = np.stack([least[:, column], most[:, column]])
                may = ((bounds[1][:, None] >= need[asked]) & (bounds[0][:, None] <= high[asked])).any(1)
                if may.any():
                    count += 1
                    heapq.heappush(waiting, (-bounds[1][may].max(), count, asked[may], bounds[:, may], below))

        wait(np.arange(len(ids)), self.root)
        while waiting:
            _, _, asked, (least, most), below = heapq.heappop(waiting)
            asked = asked[((most[:, None] >= need[asked]) & (least[:, None] <= high[asked])).any(1)]
            if not len(asked):
                continue
            if isinstance(below, Node):
                wait(asked, below)
                continue
            product = multiplied(queries[asked], self.vectors[below])
            fits = (self.labels[below] == labels[asked][:, None]) == same
            for window in range(windows):
                at, hit = np.nonzero(fits & (product >= need[asked, window][:, None]) & (product <= high[asked, window][:, None]))
                if len(at):
                    best.offer(asked[at] * windows + window, self.ids[below[hit]], -product[at, hit])
            found = best.limit().reshape(-1, windows)[asked]
            need[asked] = np.where(found == best.worst, need[asked], np.maximum(need[asked], -found))
        return best


@dataclass
class Shards:
    """Sampled vectors, and of each that is a shard's centre how far its vectors reach and over how many parts they are dealt."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    length: float
    radius: np.ndarray
    parts: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each vector and its distance."""
        centres = _lengthened(self.vectors[: len(self.radius)], self.length)
        points = _lengthened(vectors, self.length)
        found = (2 * points @ centres.T - (centres**2).sum(1)).argmax(1)
        return found, np.sqrt(((points - centres[found]) ** 2).sum(1))

    def reached(self, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """A product that the ``k`` best of each query's own label reach, by those of the sample."""
        usual = np.where((self.labels == labels[:, None]) & (self.ids != ids[:, None]), multiplied(queries, self.vectors), LEAST)
        return np.sort(usual, axis=1)[:, -k] if usual.shape[1] >= k else np.full(len(ids), LEAST)

    def visited(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each query (row) has to visit each shard (column)."""
        least, most = product_bounds(queries, self.vectors[: len(self.radius)], self.radius, self.length)
        return ((most[:, :, None] >= low[:, None]) & (least[:, :, None] <= high[:, None])).any(2)


ROWS = "shard int, id long, label long, vector array<double>, low array<long>, high array<long>"


def _matrix(column: pa.Array, rows: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1)


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors."""
    return batch.column("id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"), batch.num_rows, np.float64)


def _deal(rows: DataFrame, count: int, length: float, shard_rows: int) -> tuple[DataFrame, Shards]:
    """``rows`` (id, label, vector; ``count`` of at most ``length``) with the shard of each, and what is known of the shards."""
    spark = rows.sparkSession
    share = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30)) < min(1 << 30, math.ceil((1 << 30) * SAMPLE / count))
    sample = rows.where(share).limit(2 * SAMPLE).toArrow().combine_chunks()
    if not sample.num_rows:
        sample = rows.limit(1).toArrow().combine_chunks()
    batch = sample.to_batches()[0]
    centres = min(batch.num_rows, math.ceil(count / shard_rows))
    shards = Shards(*_columns(batch), length, np.zeros(centres), np.zeros(centres, int))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centre, distance = shards.nearest(_columns(batch)[2])
                yield pa.RecordBatch.from_arrays([pa.array(centre, pa.int32()), pa.array(distance), *batch.columns], ["centre", "distance", *batch.schema.names])

    placed = materialize(rows.mapInArrow(place, "centre int, distance double, id long, label long, vector array<double>"), "placed-vectors")
    for r in placed.groupBy("centre").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect():
        # Small tables are dealt over all cores, but no part is too small to be worth a visit.
        shards.radius[r.centre] = r.radius * (1 + SLACK) + SLACK * shards.length
        shards.parts[r.centre] = math.ceil(r.n / min(shard_rows, max(2000, math.ceil(count / spark.sparkContext.defaultParallelism))))
    first = F.array(*(F.lit(int(x)) for x in np.cumsum([0, *shards.parts[:-1]])))
    parts = F.array(*(F.lit(int(x)) for x in shards.parts))
    part = F.pmod(F.xxhash64("id"), F.element_at(parts, F.col("centre") + 1))
    return placed.select((F.element_at(first, F.col("centre") + 1) + part).cast("int").alias("shard"), "id", "label", "vector"), shards


def _send(queries: DataFrame, shards: Shards, positives: int | None) -> DataFrame:
    """``queries`` once for every shard that they have to visit.

    With ``positives`` their only window begins at what the sample reaches;
    otherwise they have windows.
    """
    first = np.cumsum([0, *shards.parts[:-1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                ids, labels, vectors = _columns(batch)
                if positives:
                    low = shards.reached(ids, labels, vectors, positives)[:, None]
                    high = np.full_like(low, MOST)
                else:
                    low, high = (_matrix(batch.column(c), len(ids), np.int64) for c in ("low", "high"))
                visited = shards.visited(vectors, low, high)
                for centre in np.nonzero(visited.any(0))[0]:
                    at = np.nonzero(visited[:, centre])[0]
                    held = batch.select(["id", "label", "vector"]).take(pa.array(at))
                    for shard in range(first[centre], first[centre] + shards.parts[centre]):
                        windows = (pa.array(list(x[at]), pa.list_(pa.int64())) for x in (low, high))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), shard), pa.int32()), *held.columns, *windows], ["shard", "id", "label", "vector", "low", "high"])

    return queries.mapInArrow(run, ROWS)


def _search(held: DataFrame, asked: DataFrame, shards: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best products in each window of each query: query_id, window, rank, vec_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, tree = None, [], None
        for whole in batches:
            shard, query = whole.column("shard").to_numpy(), whole.column("low").is_valid().to_numpy(zero_copy_only=False)
            edges = [0, *(np.nonzero((shard[1:] != shard[:-1]) | (query[1:] != query[:-1]))[0] + 1), len(shard)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a == b:
                    continue
                batch = whole.slice(a, b - a)
                if shard[a] != now:
                    now, parts, tree = shard[a], [], None
                if not query[a]:
                    parts.append(_columns(batch))
                    continue
                if tree is None and parts:
                    ids, labels, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
                    _, single = np.unique(ids, return_index=True)
                    tree, parts = CoverTree(ids[single], labels[single], vectors[single]), []
                for start in range(0, b - a if tree else 0, BLOCK):
                    block = batch.slice(start, BLOCK)
                    low, high = (_matrix(block.column(c), block.num_rows, np.int64) for c in ("low", "high"))
                    best = tree.search(*_columns(block), low, high, k, same)
                    found = best.cost != best.worst
                    row = np.nonzero(found)[0]
                    yield pa.RecordBatch.from_pydict({"query_id": best.queries[row], "window": pa.array(row % low.shape[1], pa.int32()), "vec_id": best.ids[found], "score": -best.cost[found]})

    rows = held.select("*", *(F.lit(None).cast("array<long>").alias(c) for c in ("low", "high"))).union(asked)
    near = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", F.col("low").isNotNull()).mapInArrow(run, "query_id long, window int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "window", "rank", "vec_id", "score")


def _whole(vectors: DataFrame, scale: float) -> DataFrame:
    """id, label and vector, in whole numbers, of the rows that take part."""
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector"))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def mine_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256, shard_rows: int = 100_000
) -> DataFrame:
    """Hard negatives for each positive of each anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has id, label and vector; ``anchors`` is a condition on id.
    A component x counts as the integer floor(scale * x), and a score is the
    product of these integers (it must fit a long). Higher scores come
    first, equal ones by the smaller id. An anchor's positives are its first
    ``positives`` other vectors of its label. Its negatives for one are the
    first ``negatives`` vectors of other labels that score between ``low`` and
    ``high`` percent of the positive, ends included; a positive with a score
    below zero has none. All there are, if fewer.

    Rows without id or label and vectors that are null, empty or hold a null
    or non-finite component take no part. Shorter vectors count as filled up
    with zeros. Repeated rows count once, other columns are left out, and an
    empty table gives no rows.
    """
    rows = _whole(vectors, scale)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest, least, most = rows.agg(F.count("*"), F.max(square), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if least < most:
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(most) - F.size("vector"))))
    held, shards = _deal(rows, count, math.sqrt(longest), shard_rows)
    total = int(shards.parts.sum())
    asked = held.where(anchors).drop("shard").dropDuplicates(["id"])
    alike = materialize(_search(held, _send(asked, shards, positives), total, positives, same=True), "positives")

    percent = lambda share, more: F.expr(f"(score * {share} + {more}) div 100")
    place = lambda value, k, otherwise: F.coalesce(F.max(F.when(F.col("rank") == k, value)), F.lit(otherwise).cast("long"))
    ends = [F.array(*(place(percent(share, more), k, otherwise) for k in range(1, positives + 1))).alias(name) for name, share, more, otherwise in (("low", low, 99, MOST), ("high", high, 0, LEAST))]
    windows = alike.where("score >= 0").groupBy(F.col("query_id").alias("id")).agg(*ends)
    other = _search(held, _send(asked.join(windows, "id"), shards, None), total, negatives, same=False)
    pairs = alike.select("query_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = other.join(pairs, ["query_id", "window"])
    return found.select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
