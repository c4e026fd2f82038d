"""Near-duplicate vectors against all pairs, on small rows made up for the test."""

from __future__ import annotations

import numpy as np

from kontobook.llm.embedding_dedup import near_duplicate_vectors


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 32))
    # One crowded centre, whose cells must be split.
    which = np.concatenate([np.zeros(150, int), rng.integers(0, 12, 150)])
    vectors = centres[which] + rng.normal(size=(300, 32)) * rng.choice([0.03, 0.14, 0.5], size=(300, 1))
    rows = [(i, v.astype(np.float32).tolist(), int(i % 5 == 0)) for i, v in enumerate(vectors)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(20)] + [(400, rows[0][1], None)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0, 3.0, 4.0]]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_duplicate_vectors(table, cell_rows=40).collect()}
    assert len(found) == len(rows)

    usable = [(i, np.array(v, float), l) for i, v, l in rows if i < 400]
    links, group = {i: set() for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for i, v, l in usable:
        for j, w, m in usable:
            if i < j and l == m and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    assert any(len(x) > 50 for x in links.values())
    for _ in range(20):
        for i, near in links.items():
            group[i] = min([group[i], *(group[j] for j in near)])
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_short_vectors(spark):
    rows = [(1, [1.0], 1), (2, [2.0], 1), (3, [-1.0], 1), (4, [1.0, 0.0], 1), (5, [5.0, 0.1], 1), (6, [0.0, 1.0], 1), (7, [1.0] * 3, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7)}


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(table).count() == 0
