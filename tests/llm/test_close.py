"""Near-duplicate groups, nearest vectors and largest products against brute force."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from jobwatch.llm.components import connected_components
from jobwatch.llm.nearest import Distances, nearest
from jobwatch.llm.products import LengthBuckets, Products, largest_products
from jobwatch.llm.shards import Dealt
from jobwatch.llm.simhash import keep_first, links, near_duplicates
from tests.conftest import data_dir
from tests.llm.rows import documents


def plain_components(nodes, pairs) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text: str) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_paths_stars_and_loops(spark):
    pairs = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300), (None, 4)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    real = [(a, b) for a, b in pairs if a is not None and a != b]
    assert found == plain_components({n for p in real for n in p}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("crowd", [1, 1000])
@pytest.mark.parametrize("distance", [2, 3])
def test_links_connect_all_close_fingerprints(spark, crowd, distance):
    random = np.random.default_rng(3)
    found = {int(x) for x in random.integers(0, 2**63, 40)}
    for x in list(found)[:15]:  # chains of values a few bits apart
        for _ in range(8):
            x ^= int(np.bitwise_or.reduce(1 << random.integers(0, 63, random.integers(1, 5))))
            found.add(x)
    values = dict(enumerate(sorted(found)))
    made = [tuple(r) for r in links(spark.createDataFrame(list(values.items()), "node long, bits long"), distance, distance + 3, crowd).collect()]
    close = [(a, b) for a, b in combinations(values, 2) if (values[a] ^ values[b]).bit_count() <= distance]
    assert all((values[a] ^ values[b]).bit_count() <= distance for a, b in made)
    assert plain_components(values, made) == plain_components(values, close)


def check_groups(docs) -> None:
    rows = [r for r in docs.select("doc_id", "text").collect()]
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    bits = {r.doc_id: plain_fingerprint(r.text) for r in rows if r.doc_id is not None}
    pairs = [(a, b) for a, b in combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 2]
    groups = plain_components(bits, pairs)
    for r in found:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{bits[r.doc_id]:016x}", groups[r.doc_id])


def test_near_duplicate_groups_equal_brute_force(spark):
    check_groups(documents(spark))
    check_groups(spark.read.parquet(f"{data_dir('odd')}/documents.parquet"))
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 6, 7, 8, 9, None])


def test_copies_with_equal_or_no_ids_go(spark):
    one, two, three = ("a first made-up text", "quite another text, also made up", "and a third one")
    rows = [(5, one), (5, one), (None, one), (4, one), (None, two), (None, two), (7, three), (7, two + three), (7, three)]
    kept = keep_first(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(4, one), (None, two), (7, three), (7, two + three)])


def vectors(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 12))
    rows = [(k, [float(v) for v in centres[k % 6] + 0.4 * random.normal(size=12)]) for k in range(900)]
    rows += [(k, rows[0][1]) for k in range(900, 1100)]  # one very common vector
    odd = [(2000, None), (2001, []), (2002, [float("nan")] * 12), (2003, [None, *[1.0] * 11]), (2004, [float("inf")] * 12), (2005, [0.0] * 12), (2006, [1.0, 2.0]), (5, rows[5][1]), (2007, [-3.0] * 12)]
    return spark.createDataFrame(rows + odd, "id long, vector array<double>"), dict(rows) | {2007: [-3.0] * 12}


def test_nearest_vectors(spark):
    table, held = vectors(spark)
    asked = table.where("id % 100 = 0 OR id > 1999")
    matrix, ids = np.array(list(held.values())), np.array(list(held))
    for relax, least in ((1.0, 1.0), (1.2, 0.9)):
        hits = total = 0
        found = nearest(table, asked, 10, relax, leaf=16, shard_rows=300).collect()
        for q in [k for k in held if k % 100 == 0 or k == 2007]:
            distance = np.sqrt(((matrix - held[q]) ** 2).sum(1))
            best = [(ids[k], distance[k]) for k in np.lexsort((ids, distance)) if ids[k] != q][:10]
            own = [(r.vec_id, r.score) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
            assert own == sorted(own, key=lambda x: (x[1], x[0])) and len(own) == 10
            hits, total = hits + len({x[0] for x in own} & {x[0] for x in best}), total + 10
            if relax == 1:
                assert [x[0] for x in own] == [x[0] for x in best]
        assert hits / total >= least
    assert {r.query_id for r in found} == {k for k in held if k % 100 == 0 or k == 2007}


def test_recall_on_embeddings(spark):
    table = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").selectExpr("vec_id AS id", "embedding AS vector")
    exact, found = ({tuple(r) for r in nearest(table, table.where("id % 100 = 0"), **more).select("query_id", "vec_id").collect()} for more in ({"relax": 1.0}, {}))
    assert len(exact & found) >= 0.9 * len(exact)


@pytest.mark.parametrize("high", [0.0, 0.7, 2.0])
def test_largest_products_are_exact(spark, high):
    table, held = vectors(spark)
    held = {k: np.floor(np.array(v) * 256).astype(np.int64) for k, v in (held | {2005: [0.0] * 12}).items()}
    found = largest_products(table, table.where("id % 50 = 0 OR id = 2007"), 5, bucket=64, high=high, shard_rows=300).collect()
    for q in [k for k in held if k % 50 == 0 or k == 2007]:
        best = sorted((-int(v @ held[q]), k) for k, v in held.items() if k != q)[:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [(-r.score, r.vec_id) for r in own] == best


def test_pruned_vectors_are_not_multiplied(monkeypatch):
    """Of vectors all as long as the query, those that point elsewhere are left out."""
    angle = np.linspace(0, np.pi, 400)
    matrix = np.floor(1000 * np.stack([np.cos(angle), np.sin(angle)], 1))
    multiplied = []
    plain = LengthBuckets._multiply
    monkeypatch.setattr(LengthBuckets, "_multiply", lambda self, queries, places: multiplied.append(len(places)) or plain(self, queries, places))
    LengthBuckets(np.arange(400), matrix, 5, 50, 0.7, 2).search(np.array([-1]), matrix[:1])
    assert 50 <= sum(multiplied) < 300


def test_queries_skip_shards_that_hold_no_answer():
    """Twenty far apart clusters, each a shard of its own."""
    random = np.random.default_rng(6)
    centres = 100 * random.normal(size=(20, 8))
    vectors = np.concatenate([centres, centres.repeat(30, axis=0) + random.normal(size=(600, 8))])
    for costs in (Distances(1.0), Products()):
        dealt = Dealt(np.arange(len(vectors)), vectors, 20, costs, 5)
        shard, distance = dealt.nearest(vectors)
        dealt.parts[:] = 1
        np.maximum.at(dealt.radius, shard, distance)
        visited = dealt.visited(np.arange(len(vectors)), vectors)
        assert visited.sum(1).mean() < 4
        exact = costs.of(vectors, vectors)
        np.fill_diagonal(exact, np.inf)
        best = np.argsort(exact, axis=1)[:, :5]
        assert np.take_along_axis(visited, shard[best], axis=1).all()


def test_search_without_vectors(spark):
    none = spark.createDataFrame([], "id long, vector array<float>")
    one = spark.createDataFrame([(1, [1.0])], "id long, vector array<float>")
    for search in (nearest, largest_products):
        assert search(none, none).isEmpty() and search(one, one).isEmpty()
