"""Nearest neighbours against a comparison with every vector."""

import numpy as np

from blotter.llm.neighbours import nearest_neighbours


def slow_neighbours(vectors, queries, k):
    """(query, rank, id) and the cosine, comparing all vectors of equal length."""
    out = {}
    for q, x in queries:
        near = []
        for i, y in vectors:
            if i != q and len(x) == len(y):
                near.append((-float(np.dot(x, y)) / (np.linalg.norm(x) * np.linalg.norm(y)), i))
        out |= {(q, rank, i): -s for rank, (s, i) in enumerate(sorted((round(s, 12), i) for s, i in near)[:k], 1)}
    return out


def test_finds_what_a_full_comparison_finds(spark):
    rng = np.random.default_rng(3)
    groups = rng.normal(size=(20, 16))
    rows = [(i, (groups[i % 20] * rng.uniform(1, 9) + rng.normal(size=16) * rng.choice([0.05, 0.5, 2])).tolist())
            for i in range(1500)]
    rows += [(2000 + i, rows[i][1]) for i in range(40)]  # copies
    queries = [r for r in rows if r[0] % 50 == 0]
    table = spark.createDataFrame([(*r, 7, 7) for r in rows], "id long, vector array<double>, size int, score int")
    found = nearest_neighbours(table, table.where("id % 50 = 0"), k=5, block_rows=100).collect()
    want = slow_neighbours(rows, queries, 5)
    got = {(r.query_id, r.rank, r.vec_id): r.score for r in found}
    assert len(got) == len(found) == len(want)
    assert len(got.keys() & want.keys()) >= 0.95 * len(want)
    assert all(abs(got[key] - want[key]) < 1e-9 for key in got.keys() & want.keys())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0]), (3, [-1.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]),
            (7, [1.0, None]), (8, [1.0, nan]), (9, [1.0, inf]), (10, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]),
            (11, [0.5, 0.0])]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    found = nearest_neighbours(table, table, k=5).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got[0] == [(1, 1.0), (11, 1.0), (2, 0.0), (3, -1.0)]
    assert got[1][0] == (0, 1.0) and 10 not in got and set(got) == {0, 1, 2, 3, 11}
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0
