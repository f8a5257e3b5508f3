"""The operators applied to whole tables with production settings.

Every function takes the session and the folder of the tables (``documents``,
``labels`` and ``embeddings``, each ``<name>.parquet``) and returns all rows
of its result. Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm import byte_pairs, hidden_markov, languages, nearest, packing, products, simhash, surrogates, token_counts, toxicity


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """A fixed fold of each doc_id, from 0."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The length of every document in bytes and tokens, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def close_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by two or fewer different bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = _vectors(spark, folder)
    return nearest.nearest(vectors, vectors.where("id % 100 = 0"))


def largest_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector."""
    vectors = _vectors(spark, folder)
    return products.largest_products(vectors, vectors.where("id % 50 = 0"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones outside the first of five folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(fold(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs.join(labels, "doc_id")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity_score").alias("score"), (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_pairs.encode_and_decode(_table(spark, folder, "documents"), tokenizer("byte_bpe_multi_50k.tiktoken"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data, and where they stand."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key())


def surrogate_key() -> str:
    """The secret that makes surrogates: SURROGATE_KEY, or one drawn for this call, so that nobody can make them again."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def likely_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document, learned from those outside the third of seven folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold(7) == 2).alias("held_out"))
    return hidden_markov.score_texts(docs)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the second of three folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    told = languages.tell_languages(docs.select("doc_id", "text"), languages.train_languages(docs.where(fold(3) != 1)))
    return told.select("doc_id", (fold(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"), "language_rejected")
