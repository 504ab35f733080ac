import itertools
import math

import numpy as np
import pytest

from contactflow.llm import hard_negatives
from contactflow.llm.hard_negatives import hilbert, mine, score_ranges

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (5, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    order = np.argsort(np.array([int.from_bytes(k) for k in hilbert(cells, bits)]))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_blocks_hold_no_score_outside_their_range():
    rng = np.random.default_rng(1)
    x, asked = rng.integers(-50, 50, (40, 6)).astype(float), rng.integers(-50, 50, (30, 6)).astype(float)
    low, high = score_ranges(asked, x.min(0)[None], x.max(0)[None])
    assert (low <= asked @ x.T).all() and (high >= asked @ x.T).all()


def expected(rows, anchors):
    held = {}
    for i, vector, label, _ in sorted((r for r in rows if r[0] is not None and r[2] is not None and r[1] and len(r[1]) == 4), key=lambda r: (r[0], r[2])):
        if all(v is not None and math.isfinite(v) for v in vector):
            held.setdefault(i, ([math.floor(256 * v) for v in vector], label))
    out = []
    for a in filter(anchors, held):
        score = {i: max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(v, held[a][0])))) for i, (v, _) in held.items() if i != a}
        near = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in near if held[i][1] == held[a][1]][:5]:
            fitting = [i for i in near if held[i][1] != held[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fitting[:5])]
    return sorted(out)


@pytest.mark.parametrize("block", [2048, 16])
def test_matches_brute_force_with_ties_copies_and_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "GROUP", 5)
    monkeypatch.setattr(hard_negatives, "ZONES", 7)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).round(1).tolist(), int(rng.integers(4)), "x") for i in range(400)]
    rows += [(i, [0.5, 0.5, -0.5, 0.25], i % 3, "copy") for i in range(400, 600)]
    rows += [(700, None, 1, ""), (710, [0.1] * 4, None, ""), (720, [math.nan, 1.0, 1.0, 1.0], 1, ""), (730, [None, 1.0, 1.0, 1.0], 1, ""), (740, [1.0], 1, "")]
    rows += [(750, [0.0] * 4, 1, ""), (None, [1.0] * 4, 1, ""), (760, [math.inf] * 4, 1, ""), (0, *rows[0][1:]), (770, [1e30, 0.0, 0.0, 1.0], 2, "")]
    got = mine(spark.createDataFrame(rows, SCHEMA).repartition(4), "vec_id % 10 = 0").collect()
    assert sorted(tuple(r) for r in got) == expected(rows, lambda i: i % 10 == 0)


def test_far_blocks_are_out_of_reach():
    # two far clusters made up for the test
    rng = np.random.default_rng(3)
    near, far = (np.floor(256 * (rng.normal(size=(900, 6)) * 0.02 + side)) for side in (1, -1))
    least, most = score_ranges(near[:5], np.array([near.min(0), far.min(0)]), np.array([near.max(0), far.max(0)]))
    assert (most[:, 1] < 0).all() and (least[:, 0] > 0).all()


def test_no_rows(spark):
    assert mine(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1, "")], SCHEMA)
    assert mine(alone, "vec_id % 10 = 0").collect() == []
