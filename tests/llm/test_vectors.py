"""Whitening and exact search on made-up vectors, against plain numpy."""

import numpy as np
import pytest

from ratekit.llm import nearest, whitening

SCHEMA = "vec_id long, embedding array<float>, score string, x int, cell int"


def vectors(n, width, seed=3):
    """Clustered vectors, a third of them equal."""
    rng = np.random.default_rng(seed)
    made = rng.normal(size=(5, width))[rng.integers(0, 5, n)] + rng.normal(size=(n, width)) * np.linspace(0.1, 1, width)
    made[::3] = made[0]
    return made.astype(np.float32)


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "s", 1, 2) for i, v in rows], SCHEMA)


BROKEN = [(5000, None), (5001, [float("nan")] * 6), (5002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (5100, [float("inf")] * 6)]


def test_whitening_agrees_with_numpy(spark, ws):
    made = vectors(400, 6)
    got = whitening.whiten(table(spark, [*enumerate(made), *BROKEN]), ws, 4).collect()
    whole = np.floor(256 * made.astype(float)).astype(int)
    distinct = np.unique(whole, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, ddof=0))
    values, directions = values[::-1], directions[:, ::-1]
    want = (whole - mean) @ directions[:, :4] / np.sqrt(values[:4])
    assert sorted(r.vec_id for r in got) == list(range(400))
    found = np.array([r.whitened for r in sorted(got)])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert np.allclose(np.sign(found[0]) * found, np.sign(want[0]) * want, atol=1e-9)
    assert np.allclose(got[0].explained, values[:4] / values.sum())
    assert got[0].n == n and got[0].identity_error < 1e-9
    sums = distinct.sum(axis=0).tolist()
    for row in got:
        assert row.deviation == sum((n * c - s) ** 2 for c, s in zip(whole[row.vec_id].tolist(), sums))


def test_large_components_stay_exact(spark, ws):
    rows = [(i, [2.0 ** 40 * (i + 1), float(i % 3)]) for i in range(50)]
    got = whitening.whiten(table(spark, rows), ws, 2).collect()
    whole = [[int(256 * c) for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*whole)]
    assert {r.vec_id: int(r.deviation) for r in got} == {i: sum((50 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(whole)}


def test_components_without_variance_are_left_out(spark, ws):
    flat = whitening.whiten(table(spark, [(i, [i, 2 * i, 7]) for i in range(10)]), ws, 3).collect()
    assert all(len(r.whitened) == len(r.explained) == 1 for r in flat)
    same = whitening.whiten(table(spark, [(i, [1, 2]) for i in range(10)]), ws.sub("same"), 3).collect()
    assert len(same) == 10 and all(r.whitened == [] and r.deviation == 0 for r in same)


def plain_search(rows, k):
    ids = np.array([i for i, _ in rows])
    whole = np.floor(1024 * np.array([v for _, v in rows], float)).astype(int)
    want = set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:k]
        want |= {(int(ids[q]), place, int(ids[j]), int(scores[j])) for place, j in enumerate(order, 1)}
    return want


@pytest.mark.parametrize("pivots, group_bytes, task_rows, tile", [(256, 1 << 25, 8192, 1 << 21), (7, 200, 50, 64), (1, 48, 1000, 1)])
def test_search_agrees_with_all_pairs(spark, ws, monkeypatch, pivots, group_bytes, task_rows, tile):
    for name, value in [("PIVOTS", pivots), ("GROUP_BYTES", group_bytes), ("TASK_ROWS", task_rows), ("TILE", tile)]:
        monkeypatch.setattr(nearest, name, value)
    rows = list(enumerate(vectors(400, 6)))
    got = nearest.search(table(spark, [*rows, *BROKEN, (None, rows[0][1])]), "id % 20 = 0", 10, ws)
    assert set(map(tuple, got.collect())) == plain_search(rows, 10)


def test_search_in_a_small_table_returns_all_others(spark, ws):
    rows = list(enumerate(vectors(5, 3)))
    assert set(map(tuple, nearest.search(table(spark, rows), "id % 20 = 0", 10, ws).collect())) == plain_search(rows, 10)


def test_only_near_clusters_are_sent(spark, ws):
    """Vectors that point elsewhere can't be answers and stay where they are."""
    at = np.eye(4)[np.arange(800) % 4] * 10 + np.random.default_rng(1).normal(size=(800, 4)) * 0.01
    groups = nearest.Groups(np.eye(4)[:1] * 10240, np.array([50.0]), np.array([1e8]), [[0]])
    assert groups.wanted(np.floor(1024 * at)).sum() == 200
    rows = list(enumerate(at))
    assert set(map(tuple, nearest.search(table(spark, rows), "id % 20 = 0", 3, ws).collect())) == plain_search([(i, np.float32(v)) for i, v in rows], 3)


def test_repeated_rows_are_answers_of_their_own(spark, ws):
    got = nearest.search(table(spark, [(20, [1.0]), (20, [1.0]), (3, [2.0]), (3, [2.0]), (4, [-1.0])]), "id % 20 = 0", 10, ws).collect()
    assert [(r.rank, r.id) for r in sorted(got)] == [(1, 3), (2, 3), (3, 4)]


def test_empty_tables(spark, ws):
    assert whitening.whiten(table(spark, []), ws, 4).count() == 0
    assert nearest.search(table(spark, []), "id % 20 = 0", 10, ws.sub("a")).count() == 0
    assert nearest.search(table(spark, [(1, [1.0])]), "id % 20 = 0", 10, ws.sub("b")).count() == 0


@pytest.mark.parametrize("run", [lambda t, ws: whitening.whiten(t, ws, 4), lambda t, ws: nearest.search(t, "id = 1", 1, ws)])
def test_vectors_of_different_lengths_are_an_error(spark, ws, run):
    with pytest.raises(ValueError, match="differ in length"):
        run(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]), ws)
