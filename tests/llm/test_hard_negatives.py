"""Hard negatives against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobwatch.llm import hard_negatives
from jobwatch.llm.hard_negatives import CoverTree, mine_negatives, product_bounds
from tests.conftest import data_dir

SCHEMA = "id long, label int, vector array<double>, shard string"


def plain_negatives(rows: dict[int, tuple[int, np.ndarray]], every: int, positives: int = 5, negatives: int = 3) -> set[tuple]:
    """By sorting all products of each anchor."""
    found = set()
    ids = np.array(list(rows))
    labels = np.array([rows[k][0] for k in ids])
    matrix = np.array([rows[k][1] for k in ids]).astype(np.int64)
    for anchor in ids[ids % every == 0]:
        label, vector = rows[anchor]
        score = matrix @ vector.astype(np.int64)
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != anchor]
        alike, other = ([k for k in order if (labels[k] == label) == same] for same in (True, False))
        for k in alike[:positives]:
            near = [j for j in other if 50 * score[k] <= 100 * score[j] <= 95 * score[k]]
            found |= {(anchor, ids[k], rank, ids[j], score[k], score[j]) for rank, j in enumerate(near[:negatives], 1)}
    return found


def whole(vector: list[float]) -> np.ndarray:
    return np.floor(256 * np.array(vector, np.float64))


@pytest.mark.parametrize("shard_rows", [100, 100_000])
def test_negatives_equal_brute_force(spark, shard_rows):
    random = np.random.default_rng(2)
    centres = random.normal(size=(8, 10))
    rows = [(k, int(random.integers(0, 4)), [float(v) for v in centres[k % 8] + 0.5 * random.normal(size=10)]) for k in range(700)]
    rows += [(k, k % 3, rows[10][2]) for k in range(700, 900)]  # one very common vector
    rows += [(k, 0, [0.0] * 10) for k in (1000, 1001)] + [(1050, 7, rows[3][2])]  # zeros, and a label of its own
    short = (1003, 1, rows[5][2][:4])
    odd = [(2000, None, rows[0][2]), (2050, 1, None), (2100, 1, []), (2150, 1, [float("nan")] * 10), (2200, 1, [None, *[1.0] * 9]), (None, 1, rows[0][2]), rows[50], rows[50]]
    table = spark.createDataFrame([(*r, "other") for r in [*rows, short, *odd]], SCHEMA)
    found = mine_negatives(table, F.col("id") % 50 == 0, shard_rows=shard_rows)
    held = {k: (label, whole(v + [0.0] * (10 - len(v)))) for k, label, v in [*rows, short]}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(held, 50)
    assert mine_negatives(table.limit(0), F.col("id") % 50 == 0).isEmpty() and mine_negatives(table, F.col("id") < 0).isEmpty()


def test_negatives_of_embeddings(spark):
    table = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").selectExpr("vec_id id", "IF(vec_id % 7 = 0, (label + 1) % 10, label) label", "embedding vector")
    held = {r.id: (r.label, whole(r.vector)) for r in table.collect()}
    assert {tuple(r) for r in mine_negatives(table, F.col("id") % 50 == 0, shard_rows=300).collect()} == plain_negatives(held, 50)


def test_bounds_hold_and_skip_nodes(monkeypatch):
    """Of far apart clusters, only those that can fall into the window are multiplied."""
    random = np.random.default_rng(4)
    centres = 1000 * random.normal(size=(20, 6))
    vectors = np.floor(np.repeat(centres, 300, axis=0) + 20 * random.normal(size=(6000, 6)))
    length = np.sqrt((vectors**2).sum(1).max())
    points = np.column_stack([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))])
    radius = np.sqrt(((points - points[0]) ** 2).sum(1))
    for k in range(0, 6000, 97):
        low, high = product_bounds(vectors[:50], vectors[:1], radius[k : k + 1], length)
        assert ((low[:, 0] <= vectors[:50] @ vectors[k]) & (vectors[:50] @ vectors[k] <= high[:, 0])).all()
    multiplied, plain = [], hard_negatives.multiplied
    monkeypatch.setattr(hard_negatives, "multiplied", lambda queries, held: multiplied.append(len(held)) or plain(queries, held))
    tree = CoverTree(np.arange(6000), np.repeat(np.arange(20), 300), vectors)
    best = tree.search(np.array([0]), np.array([0]), vectors[:1], np.array([[hard_negatives.LEAST]]), np.array([[hard_negatives.MOST]]), 5, True)
    score = vectors[1:300] @ vectors[0]
    assert (-best.cost[0]).tolist() == sorted(score, reverse=True)[:5]
    assert sum(multiplied) < 1500
