"""Telling a large table's rows apart by ids without shuffling whole rows.

Rows with long texts are costly to shuffle and sort. The functions here first
mark the rows whose id may be in a set; only those are shuffled and compared
exactly. A mark is one bit for each hash of an id, so the table of marks that
every task gets has at most ``SLOTS / 64`` rows, however many ids there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.session import cut_lineage

#: Hashes that ids are told apart by; more of them mean fewer rows marked in vain.
SLOTS = 2**24


def _word_and_bit(column: str) -> tuple[Column, Column]:
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS))
    return F.shiftright(slot, 6), (slot % 64).cast("int")


def split_by_ids(rows: DataFrame, ids: DataFrame, column: str = "instance_id") -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` is surely not among ``ids``, and the rest: all that are, and a few others."""
    word, bit = _word_and_bit(column)
    marks = ids.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    among = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    return marked.where(~among).select(*rows.columns), marked.where(among).select(*rows.columns)


def repeated_ids(ids: DataFrame, column: str = "instance_id") -> DataFrame:
    """The ids that occur more than once, and how often (``_seen``)."""
    return cut_lineage(ids.groupBy(column).agg(F.count("*").alias("_seen")).where("_seen > 1"))


def one_per_id(rows: DataFrame, known: DataFrame | None = None, column: str = "instance_id", unique: bool = False) -> DataFrame:
    """One of the ``rows`` for each id, none for ids that ``known`` has; only ids are compared across the whole table.

    ``unique`` tells that no two of the ``rows`` share an id.
    """
    if unique and known is None:
        return rows
    ids = rows.select(column)
    repeated = repeated_ids(ids if known is None else ids.union(known.select(column)), column)
    single, others = split_by_ids(rows, repeated, column)
    if known is None:
        return single.union(others.dropDuplicates([column]))
    # An id seen more often than it is among the rows is known, so the known ids are read once.
    values = (F.first(c).alias(c) for c in rows.columns if c != column)
    counted = others.groupBy(column).agg(*values, F.count("*").alias("_here")).join(repeated, column, "left")
    return single.union(counted.where("_seen IS NULL OR _seen = _here").select(*rows.columns))
