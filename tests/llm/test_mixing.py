import random

import pytest

from contactflow.llm.mixing import cutoffs, mix_documents, sized


def water_filling(sizes, weights, share, epochs):
    """Targets by handing out the budget again and again until nobody is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > epochs * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = epochs * sizes[s]
            left -= target[s]
        free -= over
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        source = rng.choice(["big"] * 8 + ["a", "b", "é", None])
        rows.append((i, " ".join(["w"] * rng.choice([0, 1, 5, 20, 60])) or None, source, "kept"))
    return spark.createDataFrame(rows + rows[:20], "doc_id long, text string, source string, size string").cache()


def test_each_source_meets_its_target(spark, docs):
    rows = docs.collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + len((r.text or "").split())
    want = water_filling(sizes, (5, 2, 1), 1.5, 2)
    ends = {r.source: r for r in cutoffs(sized(docs), (5, 2, 1), 1.5, 2).collect()}
    assert {s: r.source_size for s, r in ends.items()} == sizes
    assert {s: r.target for s, r in ends.items()} == pytest.approx(want)
    mixed = mix_documents(spark, docs, "").collect()
    assert mixed[0].size == "kept"
    times = {}
    taken = {}
    for r in mixed:
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
        taken[r.source] = taken.get(r.source, 0) + len((r.text or "").split())
    assert max(times.values()) <= 4
    for s, t in want.items():
        assert abs(taken.get(s, 0) - t) <= 130
    again = mix_documents(spark, docs.repartition(5), "").collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_empty_texts_and_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix_documents(spark, spark.createDataFrame([], schema), "").collect() == []
    assert mix_documents(spark, spark.createDataFrame([(1, None, None), (2, "", "a")], schema), "").count() <= 4
