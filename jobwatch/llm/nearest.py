"""Approximate nearest neighbours through vantage-point trees, one per shard.

A tree splits its vectors by their distance to a vantage point into a near
and a far half, again and again. By the triangle inequality a query's
distance to the vantage point bounds its distance to everything in a half
from below. A query visits leaves in the order of these bounds and leaves
out those whose bound, times ``relax``, exceeds its k-th distance so far.
Factor one never leaves out a neighbour; more leaves out more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.shards import Best, search_shards, usable


def _squares(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Squared distances of all queries to all vectors, up to rounding."""
    return np.maximum((queries**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * queries @ vectors.T, 0)


class Distances:
    """Euclidean distances, with bounds relaxed by the factor ``relax``."""

    def __init__(self, relax: float) -> None:
        self.relax = relax

    def of(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(_squares(queries, vectors)) * (1 + 1e-7) + 1e-7 * np.sqrt((queries**2).sum(1))[:, None]

    def least(self, queries: np.ndarray, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        return (np.sqrt(_squares(queries, centres)) * (1 - 1e-7) - radius) * self.relax


class VantagePointTree:
    """Vectors in leaves under vantage points; ``search`` gives the ``k`` nearest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, relax: float, leaf: int) -> None:
        self.ids, self.vectors, self.k, self.relax = ids, vectors, k, relax
        self.leaves: list[np.ndarray] = []
        self.root = self._split(np.arange(len(ids)), leaf, np.random.default_rng(0))

    def _split(self, rows: np.ndarray, leaf: int, random: np.random.Generator) -> int | tuple:
        if len(rows) <= leaf:
            self.leaves.append(rows)
            return len(self.leaves) - 1
        point = self.vectors[random.choice(rows)]
        distance = np.sqrt(((self.vectors[rows] - point) ** 2).sum(1))
        order = np.argsort(distance, kind="stable")
        halves = np.array_split(order, 2)
        return point, [(distance[h[0]], distance[h[-1]], self._split(rows[h], leaf, random)) for h in halves]

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each leaf and query, what the distance to the leaf's vectors is at least."""
        found = np.zeros((len(self.leaves), len(queries)))
        left = [(self.root, np.zeros(len(queries)))]
        while left:
            node, bound = left.pop()
            if isinstance(node, int):
                found[node] = bound
                continue
            point, halves = node
            distance = np.sqrt(((queries - point) ** 2).sum(1))
            left += [(child, np.maximum(bound, np.maximum(low - distance, distance - high))) for low, high, child in halves]
        return found

    def search(self, ids: np.ndarray, queries: np.ndarray) -> Best:
        best, bounds = Best(ids, self.k), self._bounds(queries)
        order = np.argsort(bounds, axis=0)
        everyone = np.arange(len(ids))
        for turn in order:
            near = bounds[turn, everyone] * self.relax <= best.limit() + 1e-9
            for leaf in np.unique(turn[near]):
                asked, rows = np.nonzero(near & (turn == leaf))[0], self.leaves[leaf]
                limit = best.limit()[asked] ** 2
                at, hit = np.nonzero(_squares(queries[asked], self.vectors[rows]) <= (limit + 1e-9 * (1 + np.minimum(limit, 1e300)))[:, None])
                exact = np.sqrt(((queries[asked[at]] - self.vectors[rows[hit]]) ** 2).sum(1))
                best.offer(asked[at], self.ids[rows[hit]], exact)
        return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.05, leaf: int = 256, shard_rows: int = 100_000) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: query_id, rank, vec_id, score.

    Both have id and vector; score is the Euclidean distance in double
    precision. Equal distances go by the smaller id; a vector with the
    query's id is no candidate. Vectors that are null, empty, zero or hold a
    null or non-finite component take no part, and a query meets vectors of
    its own size only. With fewer than ``k`` candidates all are returned;
    empty tables give no rows. Rows that repeat an id count once.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    held, asked = (x.select("id", F.col("vector").cast("array<double>").alias("vector")).where(usable("vector") & nonzero) for x in (vectors, queries))
    found = search_shards(held, asked, lambda ids, matrix: VantagePointTree(ids, matrix, k, relax, leaf), Distances(relax), k, "double", shard_rows)
    return found.withColumnRenamed("cost", "score")
