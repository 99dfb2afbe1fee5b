"""Vector operators on small invented rows, against plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.llm import vector_dedup, vector_search


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    base = random.normal(size=(12, 6))
    out = [(i, (base[i % 12] * (1 + i % 3) + random.normal(scale=0.02, size=6)).tolist(), i % 2) for i in range(90)]
    out += [(90, None, 1), (91, [0.0] * 6, 1), (92, [math.nan] * 6, 1), (93, [None] * 6, 0), (94, out[0][1], 0), (95, out[0][1], None)]
    return out


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)


def usable(rows):
    return [(i, np.array(x), label) for i, x, label in rows
            if x is not None and all(c is not None and math.isfinite(c) for c in x)]


def test_top_k_equals_brute_force(vectors, rows):
    grid = vector_search.grid_vectors(vectors, "vec_id", "embedding", 64.0)
    got = {tuple(r) for r in vector_search.top_k(grid.where("id % 20 = 0"), grid, 7).collect()}
    whole, want = [(i, np.floor(64 * x)) for i, x, _ in usable(rows)], set()
    for q, x in whole:
        if q % 20 == 0:
            best = sorted((-int(x @ y), i) for i, y in whole if i != q)[:7]
            want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want


def test_exact_multiples_of_a_vector_link(spark):
    one = vector_dedup.Node(np.ones((3, 2)), np.arange(3))
    assert [n.members.tolist() for n in one.children()] == [[0], [1], [2]]
    x = [0.3, -1.7, 0.9]
    rows = [(i, [c * 2.0 ** (i % 4) for c in x], 1) for i in range(6)] + [(6, [-c for c in x], 1), (7, x, 2)]
    got = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {tuple(r) for r in got} == {(i, 5, 0) for i in range(6)} | {(6, 0, 6), (7, 0, 7)}


def test_groups_equal_brute_force(vectors, rows, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    own = [v for v in usable(rows) if v[1].any() and v[2] is not None]
    links, group = dict.fromkeys([r[0] for r in rows], 0), {r[0]: r[0] for r in rows}
    pairs = [(a[0], b[0]) for a in own for b in own if a[0] != b[0] and a[2] == b[2]
             and a[1] @ b[1] / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.98]
    for a, _ in pairs:
        links[a] += 1
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicates(vectors).collect()}
    assert got == {i: (links[i], group[i]) for i in links}
