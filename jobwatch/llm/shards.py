"""Searching every vector for a stated set of queries, shard by shard.

Vectors are dealt over shards by the nearest of some sampled ones, the
shards' centres. How far a shard reaches from its centre bounds what a query
can find there, and the best of the sampled vectors show what it must at
least find. So a query is sent only to shards that may hold an answer. In
each, one task builds an index of the shard's vectors first, then the queries
stream past it in blocks, so a task holds one shard and one block. Every shard
gives its best for each query and the best of those are the answer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.batches import materialize

#: Queries that meet an index at once, to bound memory.
BLOCK = 1000
#: Sampled vectors: the most centres there are.
SAMPLE = 1000
#: Vectors that a shard holds at least, if there are so many near its centre.
LEAST_ROWS = 2000


class Index(Protocol):
    """Finds the best candidates of a shard for a block of queries."""

    def search(self, ids: np.ndarray, queries: np.ndarray) -> Best: ...


class Costs(Protocol):
    """What finding a vector costs a query; the least costs are the best."""

    def of(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The cost of every vector (column) for every query (row)."""
        ...

    def least(self, queries: np.ndarray, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """What any vector within ``radius`` of a centre (column) costs at least."""
        ...


class Best:
    """The ``k`` candidates with the smallest cost found so far for each query of a block.

    Equal costs are ordered by the candidate's id. A query's own id is never taken.
    """

    def __init__(self, queries: np.ndarray, k: int, dtype: type = np.float64) -> None:
        self.queries, self.k = queries, k
        self.worst = np.inf if dtype is np.float64 else np.iinfo(dtype).max
        self.cost = np.full((len(queries), k), self.worst, dtype)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, at: np.ndarray, ids: np.ndarray, cost: np.ndarray) -> None:
        """Offer candidate ``ids`` at ``cost`` to the queries at the places ``at``."""
        other = self.queries[at] != ids
        at, ids, cost = at[other], ids[other], cost[other]
        touched = np.unique(at)
        at = np.concatenate([np.repeat(touched, self.k), at])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        cost = np.concatenate([self.cost[touched].ravel(), cost])
        order = np.lexsort((ids, cost, at))
        at, ids, cost = at[order], ids[order], cost[order]
        rank = np.arange(len(at)) - np.searchsorted(at, touched)[np.searchsorted(touched, at)]
        kept = rank < self.k
        self.ids[at[kept], rank[kept]] = ids[kept]
        self.cost[at[kept], rank[kept]] = cost[kept]

    def limit(self) -> np.ndarray:
        """Each query's cost to beat or equal."""
        return self.cost[:, -1]

    def rows(self) -> pa.RecordBatch:
        found = self.cost != self.worst
        at = np.nonzero(found)[0]
        return pa.RecordBatch.from_pydict({"query_id": self.queries[at], "vec_id": self.ids[found], "cost": self.cost[found]})


def usable(vector: str) -> F.Column:
    """True when ``vector`` has components and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, np.ndarray, np.ndarray]]:
    """Runs of rows of one shard, size and kind: (shard, size), is_query, ids and the matrix."""
    for batch in batches:
        if not batch.num_rows:
            continue
        shard, size, query = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "size", "is_query"))
        new = (shard[1:] != shard[:-1]) | (size[1:] != size[:-1]) | (query[1:] != query[:-1])
        edges = [0, *(np.nonzero(new)[0] + 1), len(shard)]
        for a, b in zip(edges, edges[1:], strict=False):
            part = batch.slice(a, b - a)
            matrix = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(b - a, size[a])
            yield (shard[a], size[a]), bool(query[a]), part.column("id").to_numpy(), matrix


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((vectors**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * vectors @ centres.T, 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


class Dealt:
    """Where the vectors of one size are: sampled vectors, of which the first are centres, and each centre's shards."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, centres: int, costs: Costs, k: int) -> None:
        self.ids, self.vectors, self.costs, self.k = ids, vectors, costs, k
        self.radius, self.first, self.parts = np.full(centres, -np.inf), np.zeros(centres, int), np.zeros(centres, int)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each vector, and the distance, rounded up."""
        found = _distances(vectors, self.vectors[: len(self.radius)])
        at = found.argmin(1)
        exact = np.sqrt(((vectors - self.vectors[at]) ** 2).sum(1))
        return at, exact * (1 + 1e-9)

    def visited(self, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Whether each query (row) may find any of its best near each centre (column)."""
        known = np.where(self.ids == ids[:, None], np.inf, self.costs.of(queries, self.vectors))
        enough = np.partition(known, self.k - 1, axis=1)[:, self.k - 1] if known.shape[1] >= self.k else np.full(len(ids), np.inf)
        return (self.parts > 0) & (self.costs.least(queries, self.vectors[: len(self.radius)], self.radius) <= enough[:, None])


def _deal(rows: DataFrame, costs: Costs, k: int, shard_rows: int) -> tuple[DataFrame, dict[int, Dealt], int]:
    """``rows`` (id, size, vector) with their shard, what is known of each size's shards, and how many there are."""
    spark, dealt = rows.sparkSession, {}
    sizes = {r.size: r.n for r in rows.groupBy("size").agg(F.count("*").alias("n")).orderBy(F.desc("n")).collect()}
    for size, n in sizes.items():
        own = rows.where(F.col("size") == size)
        share = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30)) < min(1 << 30, math.ceil((1 << 30) * SAMPLE / n))
        sample = own.where(share).limit(2 * SAMPLE).toArrow()
        sample = (sample if sample.num_rows else own.limit(1).toArrow()).combine_chunks().to_batches()[0]
        dealt[size] = Dealt(sample.column("id").to_numpy(), _matrix(sample), min(sample.num_rows, SAMPLE, math.ceil(n / shard_rows)), costs, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("size").to_numpy()
            for size in np.unique(length):
                held = batch.filter(pa.array(length == size))
                centre, distance = dealt[size].nearest(_matrix(held))
                yield pa.RecordBatch.from_arrays([pa.array(centre, pa.int32()), pa.array(distance), *held.columns], ["centre", "distance", *held.schema.names])

    placed = materialize(rows.mapInArrow(place, "centre int, distance double, id long, size int, vector array<double>"), "placed-vectors")
    most = min(shard_rows, max(LEAST_ROWS, math.ceil(sum(sizes.values()) / spark.sparkContext.defaultParallelism)))
    shards, where = 0, []
    for r in placed.groupBy("size", "centre").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect():
        own, parts = dealt[r.size], math.ceil(r.n / most)
        own.radius[r.centre], own.first[r.centre], own.parts[r.centre] = r.radius, shards, parts
        where.append((r.size, r.centre, shards, parts))
        shards += parts
    known = F.broadcast(spark.createDataFrame(where, "size int, centre int, first int, parts int"))  # a row per centre
    shard = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int")
    return placed.join(known, ["size", "centre"]).select(shard.alias("shard"), F.lit(False).alias("is_query"), "id", "size", "vector"), dealt, shards


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], Index],
    costs: Costs,
    k: int,
    cost_type: str,
    shard_rows: int,
) -> DataFrame:
    """The ``k`` vectors of least cost for each query: query_id, rank, vec_id, cost.

    ``vectors`` and ``queries`` have id and vector (array<double>), all
    usable. Vectors are compared with queries of their own size only, of
    which there should be few. Rows that repeat an id count once.
    """
    held, asked = (x.select("id", F.size("vector").alias("size"), "vector") for x in (vectors, queries.dropDuplicates(["id"])))
    held, dealt, shards = _deal(held, costs, k, shard_rows)
    if not shards:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, vec_id long, cost {cost_type}")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            length = whole.column("size").to_numpy()
            for size in np.intersect1d(length, list(dealt)):
                own, of_size = dealt[size], whole.filter(pa.array(length == size))
                for start in range(0, of_size.num_rows, BLOCK):
                    batch = of_size.slice(start, BLOCK)
                    visited = own.visited(batch.column("id").to_numpy(), _matrix(batch))
                    for centre in np.nonzero(visited.any(0))[0]:
                        found = batch.filter(pa.array(visited[:, centre]))
                        for shard in range(own.first[centre], own.first[centre] + own.parts[centre]):
                            yield pa.RecordBatch.from_arrays([pa.array(np.full(found.num_rows, shard), pa.int32()), pa.array(np.ones(found.num_rows, bool)), *found.columns], ["shard", "is_query", *found.schema.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, parts, index = None, [], [], None
        for key, is_query, found, matrix in _stretches(batches):
            if key != now:
                now, ids, parts, index = key, [], [], None
            if not is_query:
                ids.append(found)
                parts.append(matrix)
            elif ids:
                if index is None:
                    single, first = np.unique(np.concatenate(ids), return_index=True)
                    index, parts = build(single, np.concatenate(parts)[first]), []
                for a in range(0, len(found), BLOCK):
                    yield index.search(found[a : a + BLOCK], matrix[a : a + BLOCK]).rows()

    rows = held.union(asked.mapInArrow(send, "shard int, is_query boolean, id long, size int, vector array<double>"))
    near = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "size", "is_query").mapInArrow(run, f"query_id long, vec_id long, cost {cost_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "cost")
