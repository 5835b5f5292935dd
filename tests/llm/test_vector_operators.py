"""Vector search and vector groups against brute force on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tallyflow.llm.components import connected_components
from tallyflow.llm.metric_search import highest_inner_products
from tallyflow.llm.vector_duplicates import near_duplicate_vectors

ODD = [(900, None), (901, [None, 1.0, 2.0, 3.0]), (902, [0.0] * 4), (903, [float("nan"), 1.0, 1.0, 1.0]), (None, [1.0] * 4)]


def test_components_of_paths_stars_and_cycles(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 230)] + [(3, 2), (2, 1), (1, 3), (5, 5), (2, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(200, 230)]} | {1: 1, 2: 1, 3: 1}
    assert got == want


@pytest.mark.parametrize("sizes", [{}, dict(SHELF_ROWS=40, SHELF_QUERIES=9, BLOCK_QUERIES=4, ROOT_ROWS=30)])
def test_search_is_exact_with_ties_and_odd_rows(spark, monkeypatch, sizes):
    """With small sizes there are several shelves and copies of them."""
    for name, value in sizes.items():
        monkeypatch.setattr(f"tallyflow.llm.metric_search.{name}", value)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (300, 5))
    vectors[50:60] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(998, None), (999, [1, None, 1, 1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    got = {}
    for r in highest_inner_products(table.where("vec_id % 7 = 0"), table, 10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for query in range(0, 300, 7):
        scores = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:10]
        assert sorted(got[query]) == [(n + 1, k, scores[k]) for n, k in enumerate(best)]


def test_search_returns_all_if_there_are_few(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, embedding array<long>")
    assert sorted((r.query_id, r.vec_id, r.score) for r in highest_inner_products(table, table).collect()) == [(1, 2, 11), (2, 1, 11)]
    assert highest_inner_products(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 7])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, block):
    """With a small block size buckets are compared in several tasks."""
    monkeypatch.setattr("tallyflow.llm.vector_duplicates.BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 4))
    vectors = np.repeat(centres, 10, axis=0) + rng.standard_normal((120, 4)) * 0.12
    vectors[100:] = vectors[3]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + ODD, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(120)
    for _ in range(120):
        group = np.minimum(group, np.where(linked, group, 999).min(axis=1))
    assert [got[k].n_links for k in range(120)] == linked.sum(axis=1).tolist()
    assert [got[k].component_id for k in range(120)] == group.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in (900, 901, 902, 903, None))


def test_pairs_just_above_the_least_cosine_are_found(spark):
    """Planted pairs at cosines from 0.951 to 0.999 among vectors that point anywhere."""
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(rng.standard_normal((1500, 64)))
    across = rng.standard_normal((1500, 64))
    across = unit(across - (across * one).sum(axis=1, keepdims=True) * one)
    cosine = rng.uniform(0.951, 0.999, (1500, 1))
    two = (cosine * one + np.sqrt(1 - cosine**2) * across) * rng.uniform(0.1, 9, (1500, 1))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(np.concatenate([one, two, unit(rng.standard_normal((1000, 64)))]))], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert sum(got[k] == got[k + 1500] == (1, k) for k in range(1500)) >= 1498
    assert all(got[k] == (0, k) for k in range(3000, 4000))
    assert near_duplicate_vectors(table.limit(0)).collect() == []
