"""Both vector searches against brute force, with ties, copies and unusable vectors."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterscope.llm import curve_search, exact_search
from rosterscope.llm.curves import hilbert_keys

SCHEMA = "vec_id long, vector array<double>, id long, block int, label string"


def table(spark, vectors: dict):
    return spark.createDataFrame([(i, v, 1, 1, "x") for i, v in vectors.items()], SCHEMA)


def brute_force(vectors: dict, asked, k: int) -> dict:
    good = {i: v for i, v in vectors.items()
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    width = max(map(len, good.values()))
    full = {i: np.pad(v, (0, width - len(v))) for i, v in good.items()}
    return {q: sorted(((i, float(sum(full[q] * full[i]))) for i in full if i != q),
                      key=lambda x: (-x[1], x[0]))[:k] for q in full if asked(q)}


def results(df) -> dict:
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found = out.setdefault(r.query_id, [])
        assert r["rank"] == len(found) + 1
        found.append((r.vec_id, r.score))
    return out


@pytest.fixture(scope="module")
def clustered():
    """Whole-number vectors in tight clusters, a third of all being the same vector."""
    rng = np.random.default_rng(4)
    centers = rng.integers(-200, 200, (12, 8))
    vectors = {i: (centers[i % 12] + rng.integers(-9, 10, 8)).astype(float).tolist() for i in range(600)}
    vectors |= {i: [50.0] * 8 for i in range(600, 900)}
    vectors |= {900: None, 901: [], 902: [1.0] * 7 + [None], 903: [float("nan")] * 8,
                904: [float("inf")] * 8, 905: [7.0, 7.0], 906: [0.0] * 8, None: [1.0] * 8}
    return vectors


def test_exact_search_equals_brute_force(spark, clustered, monkeypatch):
    monkeypatch.setattr(exact_search, "PAGE_VECTORS", 64)
    monkeypatch.setattr(exact_search, "LEAF_VECTORS", 8)
    monkeypatch.setattr(exact_search, "ROUTING_VECTORS", 40)
    monkeypatch.setattr(exact_search, "QUERIES_PER_BLOCK", 16)
    monkeypatch.setattr(exact_search, "PAGES_PER_KEY", 2)
    found = results(exact_search.top_k(table(spark, clustered), F.col("vec_id") % 5 == 0, 5))
    assert found == brute_force(clustered, lambda i: i % 5 == 0, 5)


def test_quantizing_keeps_unusable_vectors_out(spark):
    vectors = {0: [0.5, 0.25], 1: [0.25, -0.5], 2: [0.126, 0.5]}
    whole = {i: np.floor(np.array(v) * 256).tolist() for i, v in vectors.items()}
    # Made up for the test: each would be a best result if its bad component became a number.
    vectors |= {3: [9.0, float("nan")], 4: [9.0, float("inf")], 5: [float("-inf"), 9.0], 6: [9.0, None], 7: None}
    df = table(spark, vectors).withColumn("vector", exact_search.quantized(F.col("vector")))
    assert results(exact_search.top_k(df, F.lit(True), 2)) == brute_force(whole, lambda i: True, 2)


def test_exact_search_keeps_vectors_with_large_components(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "LARGE_BLOCK_VECTORS", 16)
    monkeypatch.setattr(exact_search, "PAGES_PER_KEY", 2)
    rng = np.random.default_rng(8)
    vectors = {i: rng.integers(-300, 300, 4).astype(float).tolist() for i in range(80)}
    # Near 2**60, so that scores differ by less than a double can tell; some are beyond any long.
    vectors |= {i: [2.0 ** 60, -(2.0 ** 60), float(i % 7), 1.0] for i in range(80, 120)}
    vectors |= {120: [2.0 ** 20, 0.0, 0.0, 0.0], 121: [0.0, 3e38, 0.0, -3e38], 122: [1e300] * 4}
    whole = {i: [int(x) for x in v] for i, v in vectors.items()}
    found = results(exact_search.top_k(table(spark, vectors), F.col("vec_id") % 3 == 0, 6))
    for q in range(0, 123, 3):
        scores = {i: sum(a * b for a, b in zip(whole[q], v)) for i, v in whole.items() if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:6]
        assert [i for i, _ in found.pop(q)] == best
    assert not found


def test_quantizing_large_components(spark):
    df = table(spark, {0: [5000.3, -1e30, 2.0 ** 60, -0.001]})
    assert df.select(exact_search.quantized(F.col("vector"))).first()[0] == [
        1280076.0, -256e30, 2.0 ** 68, -1.0]


def test_pages_skip_leaves_that_cannot_matter(monkeypatch):
    monkeypatch.setattr(exact_search, "LEAF_VECTORS", 10)
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(20, 4)) * 100, 10, axis=0) + rng.normal(size=(200, 4))
    points = exact_search.lengthened(points, float((points ** 2).sum(axis=1).max()))
    page = exact_search.build_page(np.arange(200), points, points[0])
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, tuple) and isinstance(at[0], slice):
                read.append(at[0].stop - at[0].start)
            return np.asarray(self)[at]

    page["vectors"] = page["vectors"].view(Watched)
    query = np.append(points[0, :-1] * 3, 0)
    away = float(np.linalg.norm(query - points[0]))
    ids, scores = exact_search.search_page(page, query, -1, away, 3, np.inf)
    want = np.argsort(-(points @ query), kind="stable")[:3]
    assert sorted(ids.tolist()) == sorted(want.tolist())
    assert np.allclose(sorted(scores), sorted((points @ query)[want]))
    assert sum(read) < 200


def test_nearest_found_are_the_true_ones_in_clusters(spark, clustered, monkeypatch):
    monkeypatch.setattr(curve_search, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(curve_search, "FLOOR_VECTORS", 20)
    found = results(curve_search.nearest(table(spark, clustered), F.col("vec_id") % 5 == 0, 5))
    zero = {i: v for i, v in clustered.items() if not v or any(v)}
    true = brute_force(zero, lambda i: i % 5 == 0, 5)
    assert found.keys() == true.keys()
    hits = sum(len(set(found[q]) & set(true[q])) for q in true)
    assert hits >= 0.9 * sum(map(len, true.values()))


def test_nearest_reach_nine_tenths_without_structure(spark, monkeypatch):
    monkeypatch.setattr(curve_search, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(curve_search, "FLOOR_VECTORS", 40)
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(1500, 24)))}
    found = results(curve_search.nearest(table(spark, vectors), F.col("vec_id") % 20 == 0, 20))
    true = brute_force(vectors, lambda i: i % 20 == 0, 20)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits >= 0.9 * 20 * len(true)
    assert all(s == pytest.approx(float(np.dot(vectors[q], vectors[i]))) for q in found for i, s in found[q])


@pytest.mark.parametrize("size", [7, 100])
def test_all_nearest_come_from_blocks_of_the_curve(spark, monkeypatch, size):
    """Without neighbouring blocks most true neighbours are missed, yet ``k`` are found."""
    monkeypatch.setattr(curve_search, "BLOCK_VECTORS", size)
    monkeypatch.setattr(curve_search, "window_reach", lambda *_: 0)
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(1500, 24)))}
    found = results(curve_search.nearest(table(spark, vectors), F.col("vec_id") % 20 == 0, 20))
    true = brute_force(vectors, lambda i: i % 20 == 0, 20)
    assert {q: len(f) for q, f in found.items()} == dict.fromkeys(true, 20)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits < 0.7 * 20 * len(true)


@pytest.mark.parametrize("search", [exact_search.top_k, curve_search.nearest])
def test_few_and_no_vectors(spark, search):
    few = {0: [1.0, 2.0], 3: [2.0, 1.0], 4: [2.0, 1.0]}
    assert results(search(table(spark, few), F.col("vec_id") == 0, 5)) == {0: [(3, 4.0), (4, 4.0)]}
    assert search(table(spark, {1: None}), F.lit(True), 5).count() == 0
    assert search(table(spark, few).limit(0), F.lit(True), 5).count() == 0


@pytest.mark.parametrize("search", [exact_search.top_k, curve_search.nearest])
def test_repeated_rows_take_no_places(spark, search):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-99, 99, 4).astype(float).tolist() for i in range(60)}
    df = table(spark, vectors)
    repeated = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("vec_id") % 7 + 1))).drop("copy")
    assert results(search(repeated, F.col("vec_id") % 4 == 0, 5)) == brute_force(
        vectors, lambda i: i % 4 == 0, 5)
    differing = df.unionByName(df.withColumn("vector", F.transform("vector", lambda x: x + 1)))
    assert results(search(differing, F.col("vec_id") % 4 == 0, 5)) == brute_force(
        vectors, lambda i: i % 4 == 0, 5)


@pytest.mark.parametrize("dims,bits", [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_hilbert_keys_visit_neighbouring_cells(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
