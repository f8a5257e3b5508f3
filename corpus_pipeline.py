"""Preparing the documents for training: from raw texts to packed sequences.

Four stages, each over everything that the one before kept: toxic documents
go, one document of each group of near copies stays, personal data gets
surrogates, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm import packing, simhash, surrogates, toxicity
from jobwatch.llm.batches import materialize, spare_name
from jobwatch.llm.queries import surrogate_key, tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier, learned from the labelled ones, scores below one half.

    Those without text stay, and all documents if the labels don't tell toxic texts from others: there
    are none, they match no document or are all the same.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    if not model.weights.any():
        return docs
    score, wordless = spare_name(docs, "score"), F.coalesce(F.trim("text"), F.lit("")) == ""
    return toxicity.score_toxicity(docs, model, score).where((F.col(score) < 0.5) | wordless).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return simhash.keep_first(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    replaced = surrogates.replace_personal_data(docs, surrogate_key(), spare_name(docs, "entities")).withColumn("n_chars", F.length("text").cast("long"))
    return replaced.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents' tokens in sequences of 2048: a row per piece."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
