"""Small helpers shared by the Arrow functions of this package."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobwatch.session import new_output_dir

_PLAIN = "A-Za-z0-9À-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԯא-תء-غف-يऄ-हก-ฮა-ჰ"
#: A single space between two letters or digits of scripts with spaces: no tokenizer here joins text across it.
SAFE_SPACE = re.compile(rf"(?<=[{_PLAIN}]) (?=[{_PLAIN}])")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later jobs read the files, so a lost executor costs a task, not the
    whole lineage, and several readers don't compute ``df`` again.
    """
    folder = new_output_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def by_size(items: list, sizes: list[int], limit: int) -> Iterator[list]:
    """``items`` in order, in lists whose sizes sum to at most ``limit`` (or hold one item)."""
    held: list = []
    total = 0
    for item, size in zip(items, sizes, strict=True):
        if held and total + size > limit:
            yield held
            held, total = [], 0
        held.append(item)
        total += size
    if held:
        yield held


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with about ``limit`` bytes of ``column``, and its texts (null as empty)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        at = 0
        for part in by_size(sizes, sizes, limit):
            held = batch.slice(at, len(part))
            yield held, [x or "" for x in held.column(column).to_pylist()]
            at += len(part)


def safe_parts(text: str, limit: int) -> list[tuple[int, int]]:
    """Ranges of ``text`` of about ``limit`` characters that end before a space between two words.

    A stretch without such a space stays whole. Every range but the first
    begins with that space.
    """
    found, start = [], 0
    while len(text) - start > limit:
        cut = SAFE_SPACE.search(text, start + limit)
        if not cut:
            break
        found.append((start, cut.start()))
        start = cut.start()
    return [*found, (start, len(text))]
