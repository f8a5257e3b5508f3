"""Looking up each row's predecessor within its key, without a per-key window.

``lag(...).over(Window.partitionBy(key).orderBy(order))`` gathers all of a
key's rows into one task; if one job owns a third of the captures, one task
sorts a third of the data. :func:`with_previous` splits each key's rows
into buckets (for captures, their day), takes the predecessor inside each
(key, bucket) with a window, and fills the first row of every bucket from
the last row of the key's previous non-empty bucket. That carry comes from
one summary row per (key, bucket) — a partial aggregation — and a window
over those summaries only, which stays small however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, key: str, order: str, values: list[str], bucket: Column, prefix: str = "previous_"
) -> DataFrame:
    """Adds ``<prefix><order>`` and ``<prefix><value>`` from the key's previous row.

    ``order`` must be non-null and unique within a key; ``bucket`` must not
    decrease as ``order`` increases (a truncation of it, such as its day).
    The first row of a key gets NULLs.
    """
    carried = [order, *values]
    rows = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(key, "_bucket").orderBy(order)
    rows = rows.select("*", *[F.lag(c).over(inside).alias(f"_in_{c}") for c in carried])
    last = rows.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carried]), F.col(order)).alias("_last")
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(
        F.col(key).alias("_c_key"), F.col("_bucket").alias("_c_bucket"), F.lag("_last").over(across).alias("_carry")
    )
    joined = rows.join(carry, (F.col(key) == F.col("_c_key")) & (F.col("_bucket") == F.col("_c_bucket")))
    first_here = F.col(f"_in_{order}").isNull()
    out = joined.select(
        *df.columns,
        *[
            F.when(first_here, F.col("_carry")[c]).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}")
            for c in carried
        ],
    )
    return out


#: Tasks that one key's rows are spread over in :func:`spread_join`.
PARTS = 64


def spread_join(rows: DataFrame, per_key: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """``rows`` joined on ``key`` to ``per_key`` (one row per key), each key's rows spread over many tasks.

    Both sides are also matched on a part of the key, given by the hash of
    the column ``spread``; ``per_key`` is repeated for every part. An
    aggregate by ``key`` after it combines the parts map-side first, so a key
    that owns a third of the rows never meets in one task.
    """
    part = F.pmod(F.xxhash64(spread), F.lit(PARTS)).cast("int")
    repeated = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("_part", part).join(repeated, [key, "_part"], how).drop("_part")


def with_next(rows: DataFrame, key: str, marked: Column, order: str = "instance_id") -> DataFrame:
    """``rows`` with ``_next``: the smallest ``marked`` value of the key at or after the row.

    ``marked`` is the row's own ``order`` value or NULL. The column
    ``_bucket`` must hold a truncation of ``order``: the lookup works within
    each (key, bucket), and one summary row per bucket carries answers on.
    """
    here = Window.partitionBy(key, "_bucket").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(key).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_here", F.min(marked).over(here))
    carried = rows.groupBy(key, "_bucket").agg(F.min(marked).alias("_first")).select(key, "_bucket", F.min("_first").over(later).alias("_later"))
    return found.join(carried, [key, "_bucket"]).withColumn("_next", F.coalesce("_here", "_later")).drop("_here", "_later")
