"""The stages that prepare documents for training. All texts are made up."""

from __future__ import annotations

import os

import pytest

from corpus_pipeline import STAGES, drop_toxic, run
from tests.llm.rows import TEXTS, documents


@pytest.mark.parametrize("labels", [[], [(77, 1), (78, 0)], [(1, 1), (2, 1)], [(1, 0), (2, 0)], [(1, None)]])
def test_all_documents_stay_without_both_labels(spark, scratch, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = documents(spark)
    kept = drop_toxic(spark, docs, scratch)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS)


def test_toxic_documents_go(spark, scratch):
    texts = [(k, "vile scum" if k % 2 else "kind words") for k in range(40)]
    spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id for r in drop_toxic(spark, documents(spark, texts), scratch).collect()} == set(range(0, 40, 2))


def test_the_whole_pipeline(spark, scratch):
    """Toxic texts and copies go, a made-up person gets another name, and all that is left is packed whole."""
    texts = [(k, f"vile scum number {k}" if k % 2 else f"kind words about topic {k} and then some more of them, {k} times") for k in range(40)]
    texts += [(100, texts[0][1]), (101, None), (102, ""), (103, "Mr Thomas Miller likes kind words, said Miller")]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    now, columns = docs, docs.columns
    for name, stage in STAGES[:-1]:
        now = stage(spark, now, scratch)
        assert now.columns == columns, name
    left = {r.doc_id: r for r in now.collect()}
    # The null text and the empty one are copies of each other.
    assert set(left) == {*range(0, 40, 2), 101, 103}
    assert "Miller" not in left[103].text and left[103].text.startswith("Mr ") and left[103].entities == [1] and left[2].text == texts[2][1]
    packed = run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(left)
    assert os.path.isdir(scratch) and all(r.offset + r.length <= 2048 for r in packed)
