"""Small tables for the tests of the text operators, odd rows included. All texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog, and the dog doesn't mind at all."),
    (2, "the quick brown fox jumps over the lazy dog, and the dog doesn't mind at all."),
    (3, None),
    (4, ""),
    (5, "  \t\r\n  "),
    (6, "Größe çà et là — ñandú 東京 🙂 İstanbul <|endoftext|> <s> ▁x"),
    (7, "word " * 30_000 + "end"),
    (8, "x" * 3000),
    (9, "one"),
    (9, "one"),
    (None, "a row without an id"),
]


def documents(spark: SparkSession, texts: list = TEXTS) -> DataFrame:
    """``texts`` with further columns whose names operators might use themselves."""
    rows = [(i, t, "en", "made up", 0, 0.5, [1]) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, entities array<int>")
