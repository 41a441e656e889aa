"""Hard negatives against scores of all pairs; the order of the blocks and what they spare."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

import strata.llm.hard_negatives as hard_negatives
from strata.llm.hard_negatives import VectorBlocks, Search, mine_hard_negatives
from strata.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def all_pairs(rows):
    """The expected result for rows with ids that don't repeat; every third id is an anchor."""
    usable = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], y) for i, v, y, _ in rows
              if y is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for i, v, y in usable:
        if i % 3 == 0:
            score = {j: (-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in usable if j != i}
            own = sorted(s for s in score.values() if s[2] == y)[:5]
            for p, positive, _ in own:
                near = [(n, j) for n, j, z in sorted(score.values()) if z != y and -30 * p <= -100 * n <= -90 * p]
                found |= {(i, positive, r, j, -p, -n) for r, (n, j) in enumerate(near[:10], 1)}
    return found


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dims)))
        order = np.lexsort(hilbert_keys(cells, bits).T[::-1])
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_negatives_of_all_anchors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    points = centres[rng.integers(0, 6, 400)] + 0.3 * rng.normal(size=(400, 12))
    points[50:90] = points[50]  # ties
    rows = [(i, p.tolist(), int(rng.integers(0, 4)), None) for i, p in enumerate(points)]
    rows += [(900, None, 1, None), (903, [1.0] * 12, None, 0.5), (906, [float("nan")] * 12, 1, None),
             (909, [None] * 12, 2, None), (912, [float("inf")] + [0.0] * 11, 1, None), (915, [1.0, -2.0], 1, None),
             (918, [], 1, None), (921, [2000.0] * 12, 3, None), (924, [1.0] * 12, 77, None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    for small in (False, True):  # one block and one group, then many of both
        if small:
            monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
            monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 50)
        found = mine_hard_negatives(vectors, F.col("vec_id") % 3 == 0).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == all_pairs(rows)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 3 == 0).count() == 0


def test_far_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    corners = np.array([[400, 0], [0, 400], [-400, 0], [0, -400]])
    rows = [(i, 1, (corners[i % 4] + rng.integers(-9, 9, 2)).tolist(), False) for i in range(400)]
    blocks = VectorBlocks(spark.createDataFrame(rows, "id long, label long, x array<int>, is_anchor boolean"))
    one = np.ones((1, 1))
    near = Search(np.array([-1]), np.array([1]), np.array([[400, 0]]), one * 100_000, one * np.inf, same_label=True, best=500)
    found = blocks.find(near)
    assert {r.id for r in found.collect()} == {i for i in range(400) if i % 4 == 0}
    zones = blocks.zones.toPandas()
    reached = near.reaches(np.stack(zones["least"]), np.stack(zones["greatest"]))
    assert 0 < (reached > 0).sum() <= len(zones) // 2
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
