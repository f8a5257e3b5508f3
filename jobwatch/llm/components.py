"""Connected components of a link table, by alternating star contraction.

Each round links every node's larger neighbours to its smallest one, then
its smaller neighbours likewise. Paths halve in length, so the number of
rounds grows with their logarithm, and what is left are stars around the
smallest node of each component. Only link tables are shuffled; nothing is
collected but a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.batches import materialize


def _to_smallest(links: DataFrame, purpose: str) -> DataFrame:
    """Links ``(u, v)`` with the smallest ``v`` of each ``u`` as ``least``."""
    smallest = materialize(links.groupBy("u").agg(F.min("v").alias("least")), purpose)
    return links.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Node and component (its smallest reachable node) for every node in ``links`` (a, b).

    Repeated links and links in either direction count once; a link from a
    node to itself or with a null end is ignored. No links give no rows.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = materialize(pairs.where("a IS NOT NULL AND b IS NOT NULL AND u <> v").distinct(), "components")
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(pairs.select("v", "v").distinct())
        seen = state
        both = pairs.union(pairs.select("v", "u"))
        large = _to_smallest(both, "components-least").where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        large = materialize(large.distinct(), "components-large")
        small = _to_smallest(large, "components-least")
        joined = small.select(F.col("v").alias("u"), F.col("least").alias("v")).union(small.select("u", "least"))
        pairs = materialize(joined.where("u <> v").distinct(), "components")
