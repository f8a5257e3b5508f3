"""Exact search for the largest inner products, bucket by bucket of vector lengths.

Within a shard, vectors are sorted by length into buckets. A query's k-th
product so far, divided by its own length and the bucket's largest, is the
cosine that a vector of the bucket needs at least. Above one the bucket is
left out. If that cosine is low, only vectors too short to reach it are left
out; if it is high, the query's largest coordinates bound the same
coordinates of any vector that close, and vectors outside those bounds are
left out. What remains for any query of a block is multiplied, and the answer
is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.shards import Best, search_shards, usable

#: Sums of products below this are exact in double precision.
EXACT = 2.0**53
#: Margin for rounding in the bounds.
SLACK = 1e-9


class Products:
    """Inner products as costs: the largest are the least. Bounds allow for rounding."""

    def of(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return -(queries @ vectors.T) + SLACK * self._most(queries, vectors, 0)

    def least(self, queries: np.ndarray, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        length = np.sqrt((queries**2).sum(1))[:, None]
        return -(queries @ centres.T) - length * radius - SLACK * self._most(queries, centres, radius)

    def _most(self, queries: np.ndarray, vectors: np.ndarray, radius: np.ndarray | int) -> np.ndarray:
        return np.sqrt((queries**2).sum(1))[:, None] * (np.sqrt((vectors**2).sum(1)) + np.maximum(radius, 0))


class LengthBuckets:
    """Integer vectors in buckets of about equal length; ``search`` gives the ``k`` largest products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, bucket: int, high: float, focus: int) -> None:
        length = np.sqrt((vectors**2).sum(1))
        order = np.argsort(-length, kind="stable")
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self.units = self.vectors / np.maximum(self.length, SLACK)[:, None]
        self.k, self.bucket, self.high, self.focus = k, bucket, high, focus
        self.largest = np.abs(vectors).max()

    def _close(self, units: np.ndarray, cosine: np.ndarray, rows: slice) -> np.ndarray:
        """Which vectors of the bucket may reach ``cosine``, judged by each query's largest coordinates."""
        found = np.ones((len(units), rows.stop - rows.start), bool)
        everyone = np.arange(len(units))
        for place in np.argsort(-np.abs(units), axis=1)[:, : self.focus].T:
            own = units[everyone, place]
            middle, reach = own * cosine, np.sqrt(np.maximum((1 - own**2) * (1 - cosine**2), 0)) + SLACK
            # For cosines above the query's own coordinate the interval reaches to the pole.
            low = np.where(-own >= cosine, -1, middle - reach)
            top = np.where(own >= cosine, 1, middle + reach)
            theirs = self.units[rows, place].T
            found &= (theirs >= low[:, None] - SLACK) & (theirs <= top[:, None] + SLACK)
        return found

    def _multiply(self, queries: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Products of ``queries`` with the vectors at ``places``."""
        return (queries @ self.vectors[places].astype(queries.dtype).T).astype(np.int64)

    def search(self, ids: np.ndarray, queries: np.ndarray) -> Best:
        best = Best(ids, self.k, np.int64)
        length = np.maximum(np.sqrt((queries**2).sum(1)), SLACK)
        units = queries / length[:, None]
        whole = np.float64 if self.largest * np.abs(queries).max() * queries.shape[1] < EXACT else np.int64
        for start in range(0, len(self.ids), self.bucket):
            rows = slice(start, min(start + self.bucket, len(self.ids)))
            needed = np.where(best.limit() == best.worst, -np.inf, -best.limit().astype(float))
            cosine = needed / (length * max(self.length[start], SLACK))
            asked = np.nonzero(cosine <= 1 + SLACK)[0]
            if not len(asked):
                continue
            may = length[asked, None] * self.length[rows] * (1 + SLACK) >= needed[asked, None]
            steep = cosine[asked] >= self.high
            may[steep] &= self._close(units[asked[steep]], np.minimum(cosine[asked[steep]], 1), rows)
            left = np.nonzero(may.any(0))[0]
            if not len(left):
                continue
            product = self._multiply(queries[asked].astype(whole), start + left)
            at, hit = np.nonzero(may[:, left] & (-product <= best.limit()[asked, None]))
            best.offer(asked[at], self.ids[start + left[hit]], -product[at, hit])
        return best


def largest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256, bucket: int = 1024, high: float = 0.7, focus: int = 4, shard_rows: int = 100_000
) -> DataFrame:
    """The ``k`` largest inner products with each of ``queries``: query_id, rank, vec_id, score.

    Both tables have id and vector. A component x counts as the integer
    floor(scale * x), and score is the product of these integers (it must
    fit a long). Equal products go by the smaller id; a vector with the
    query's id is no candidate. Vectors that are null, empty or hold a null
    or non-finite component take no part; zero vectors do. A query meets
    vectors of its own size only. With fewer than ``k`` candidates all are
    returned; empty tables give no rows. Rows that repeat an id count once.
    ``high`` is the cosine from which coordinates, ``focus`` of them, prune.
    """
    held, asked = (x.select("id", F.col("vector").cast("array<double>").alias("vector")).where(usable("vector")) for x in (vectors, queries))
    held, asked = (x.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("double"))) for x in (held, asked))
    found = search_shards(held, asked, lambda ids, matrix: LengthBuckets(ids, matrix, k, bucket, high, focus), Products(), k, "long", shard_rows)
    return found.select("query_id", "rank", "vec_id", (-F.col("cost")).alias("score"))
