import math

import numpy as np

from contactflow.llm.neighbours import nearest, visit


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    a, b, sizes = rng.random(6), rng.random(5), rng.integers(0, 3, 30)
    want = [c for c in np.argsort((a[:, None] + b).ravel()) if sizes[c]]
    assert visit(a, b, sizes, 10**9) == want


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)).astype("f4")
    x[100:400] = x[50]
    rows = [(i, v.tolist(), "v") for i, v in enumerate(x)]
    rows += [(5000, None, ""), (5050, [0.0] * 16, ""), (5100, [math.nan] * 16, ""), (5150, [None] * 16, ""), (5200, [1.0] * 3, ""), (None, [1.0] * 16, "")]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string"), "vec_id % 50 = 0").collect()
    u = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        assert r.query_id < 1500 and abs(r.score - u[r.query_id] @ u[r.vec_id]) < 1e-9
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 50):
        score = (u @ u[q]).round(12)
        score[q] = -9
        hits += len(set(np.lexsort((np.arange(1500), -score))[:5]) & set(found[q]))
    assert hits >= 0.9 * 5 * 30
    assert found[50] == [100, 101, 102, 103, 104] and found[150] == [50, 100, 101, 102, 103]


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest(spark.createDataFrame([], schema), "vec_id = 0").collect() == []
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], schema)
    assert [(r.vec_id, r["rank"]) for r in nearest(two, "vec_id = 0").collect()] == [(1, 1)]
    line = spark.createDataFrame([(0, [2.0]), (1, [-1.0]), (2, [0.5])], schema)
    assert [(r.vec_id, r.score) for r in nearest(line, "vec_id = 0").orderBy("rank").collect()] == [(2, 1.0), (1, -1.0)]
