"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import hard_negatives as module

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def plain_search(rows, is_anchor, size=5):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted({(-product(v, w), j, other == label) for j, other, w in rows if j != i})
        for cost, j, _ in [x for x in scored if x[2]][:size]:
            hard = [x for x in scored if not x[2] and 80 * -cost <= 100 * -x[0] <= 100 * -cost][:size]
            out |= {(i, j, rank, other, -cost, -c) for rank, (c, other, _) in enumerate(hard, start=1)}
    return out


def some_rows():
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 0.2, (6, 20))
    rows = [(k, int(draw.integers(0, 3)), [float(np.float32(x)) for x in centres[k % 6] + draw.normal(0, 0.05, 20)]) for k in range(300)]
    rows += [(300 + k, k % 2, rows[0][2]) for k in range(40)] + [rows[7], rows[7]]  # one vector many times, one row three times
    return rows + [(400, None, rows[0][2]), (401, 1, None), (402, 1, [None] * 20), (403, 1, [math.nan] * 20), (404, 1, [math.inf] * 20), (405, 1, [0.5]), (410, 2, [])]


@pytest.mark.parametrize("limits", [{}, {"ANCHOR_BYTES": 4000, "TILE_PAIRS": 100}])
def test_equals_search_over_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(module, name, value)
    table = spark.createDataFrame([(*r, "clashing name") for r in some_rows()], SCHEMA).repartition(5)
    found = module.hard_negatives(table, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == plain_search(some_rows(), lambda i: i % 10 == 0)


def test_bounds_drop_pairs_before_they_are_scored(spark):
    draw = np.random.default_rng(6)
    centres = np.repeat(draw.normal(0, 1, (8, 8)), 4, axis=1)  # smooth vectors: few segments describe them well
    rows = [(k, 0, [float(x) for x in centres[k % 8] + draw.normal(0, 0.01, 32)]) for k in range(400)]
    stored = module.Block(module.store_summaries(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), 256.0).toArrow())
    exact = stored.vectors @ stored.vectors.T
    low = np.sort(exact, axis=1)[:, -20]
    a, r, score = module.scored_pairs(stored, stored, np.ones(exact.shape, bool), low, np.full(400, np.inf))
    kept = np.zeros(exact.shape, bool)
    kept[a, r] = True
    assert kept[exact >= low[:, None]].all() and (exact[a, r] == score).all()
    assert kept.mean() < 0.3


def test_empty_table(spark):
    assert module.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
