"""Hard negatives against a plain search, on small rows made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kontobook.llm import hard_negatives


def plain_search(rows, is_anchor, positives, negatives):
    """All scores of each anchor in one sorted list."""
    found = set()
    for a, (anchor, label) in rows.items():
        if not is_anchor(a):
            continue
        scored = sorted((-int(anchor @ v), i, l) for i, (v, l) in rows.items() if i != a and len(v) == len(anchor))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


def test_negatives_match_a_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(-20, 20, size=(6, 20))
    table = {i: (centres[rng.integers(6)] + rng.integers(-15, 15, size=20), int(rng.integers(3))) for i in range(400)}
    # Many copies of one vector, and vectors of another length.
    table |= {i: (table[0][0], int(i % 2)) for i in range(400, 520)}
    table |= {i: (rng.integers(-9, 9, size=3), int(i % 2)) for i in range(520, 560)}
    rows = [(i, v.astype(float).tolist(), l, "x") for i, (v, l) in table.items()]
    odd = [(None, 1), ([], 1), ([None] * 20, 1), ([float("nan")] * 20, 1), ([float("inf")] * 20, 1), ([1.0] * 20, None)]
    odd = [(1000 + 10 * i, v, l, "odd") for i, (v, l) in enumerate(odd)]
    frame = spark.createDataFrame(rows + rows[:30] + odd, "vec_id long, embedding array<double>, label int, score string")
    is_anchor = lambda i: i % 10 == 0
    expected = plain_search(table, is_anchor, 5, 10)
    assert len({a for a, *_ in expected}) > 40

    def mined():
        found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
        assert len(found) == len({tuple(r) for r in found})
        return {(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in found}

    assert mined() == expected
    # The same from many blocks and parts.
    whole = hard_negatives.best_rows
    monkeypatch.setattr(hard_negatives, "best_rows", lambda *given: whole(*given, block_queries=50, part_rows=90))
    assert mined() == expected


def test_summaries_bound_scores():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 30, 32)) + rng.normal(size=(2, 30, 1))
    widths = []
    for n in (1, 4, 16, 32):
        (m, s), (k, t) = hard_negatives.summarise(a, n), hard_negatives.summarise(b, n)
        middle, spread = m @ k.T, s @ t.T
        assert (np.abs(a @ b.T - middle) <= spread + 1e-9).all()
        widths.append(spread.mean())
    assert widths == sorted(widths, reverse=True) and widths[-1] < 1e-9


def test_empty_table(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(rows, F.lit(True)).count() == 0
