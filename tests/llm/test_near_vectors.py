"""Near-duplicate vectors against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tillwise.llm import near_vectors

ROWS = "vec_id long, embedding array<float>, label int, copies string"


def _noisy_groups(groups: int, size: int, dimensions: int, spread: float, seed: int = 1) -> np.ndarray:
    """Vectors in groups around random directions; members are about ``spread`` away from their centre."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(groups, 1, dimensions))
    centres /= np.linalg.norm(centres, axis=2, keepdims=True)
    steps = pick.normal(size=(groups, size, dimensions)) / np.sqrt(dimensions)
    return (centres + spread * steps * pick.random((groups, size, 1))).reshape(-1, dimensions).astype(np.float32)


def _all_pairs(vectors: np.ndarray) -> tuple[list[int], list[int]]:
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    least = np.arange(len(vectors))
    while True:
        lower = np.where(links, least[None, :], len(vectors)).min(1)
        if (lower == least).all():
            return (links.sum(1) - 1).tolist(), least.tolist()
        least = lower


@pytest.mark.parametrize("dimensions, spread, reach, block", [(64, 0.3, None, 2048), (3, 0.3, None, 40), (32, 0.4, 1.0, 25)])
def test_equals_all_pairs(spark, monkeypatch, dimensions, spread, reach, block):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)  # small blocks cut cells into many pairs
    vectors = _noisy_groups(30, 20, dimensions, spread)
    vectors[100:140] = vectors[100]
    docs = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(vectors)], ROWS)
    got = near_vectors.near_vectors(docs, reach=reach).orderBy("vec_id").collect()
    links, components = _all_pairs(vectors)
    assert [r.n_links for r in got] == links
    assert [r.component_id for r in got] == components
    assert [r.kept for r in got] == [i == c for i, c in enumerate(components)]


def test_odd_vectors_link_with_nothing(spark):
    rows = [(0, None), (1, []), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (None, [1.0, 2.0]), (7, [1.0, 2.0]), (8, [2.0, 4.0, 0.0]), (9, [-1.0, -2.0]), (10, [1.0, 2.0]), (10, [1.0, 2.0])]
    found = near_vectors.near_vectors(spark.createDataFrame([(i, v, 1, "x") for i, v in rows], ROWS)).collect()
    got = sorted((tuple(r) for r in found), key=str)
    assert got == sorted([(i, 0, i, True) for i in (0, 1, 2, 3, 4, 5, 9)] + [
        (None, 0, None, True), (7, 3, 7, True), (8, 3, 7, False), (10, 3, 7, False), (10, 3, 7, False)], key=str)


def test_empty_table(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], ROWS)).collect() == []


def test_groups_of_a_link_matrix():
    links = np.zeros((4, 4), dtype=bool)
    links[[0, 1, 1, 3], [0, 0, 2, 3]] = True
    rows, columns = near_vectors.group_roots(links)
    assert rows.tolist() == [0, 0, -1, 3] and columns.tolist() == [0, -1, 0, 3]
