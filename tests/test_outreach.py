"""Upload lists, campaigns of many runs at once and the catalog shortlist, against plain Python over their parts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions.dates import add_event_dates
from contactflow.operators import catalog


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def as_tuples(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_shortlist_holds_the_best_distinct_events(spark, folder):
    events = catalog.read_catalog(tables.load(spark, folder, "catalog_snapshots"))
    passing = {(r.snapshot_id, r.position) for r in catalog.filter_catalog(events, **catalog.SEARCH_BRIEF).collect()}
    best = {}
    for r in events.withColumn("k", F.struct(F.lower(F.trim("name")), F.lower(F.trim("date")))).collect():
        if (r.snapshot_id, r.position) in passing:
            text = " ".join([r.name or "", r.description or "", *(r.categories or []), *(r.topics or [])]).lower()
            hits = sum(t in text for t in catalog.SEARCH_TOPICS)
            newest = -r.discovered_at.timestamp()
            order = (newest, r.snapshot_id, r.position)
            best[r.k] = min(best.get(r.k, ((0, 0, 0), 0)), (order, hits))
    want = sorted((-hits, *order) for order, hits in best.values())[:40]
    got = catalog.discovery_shortlist(events).orderBy("rank").collect()
    assert [(r.snapshot_id, r.position, r["rank"], r.hits) for r in got] == [(s, p, i + 1, -h) for i, (h, _, s, p) in enumerate(want)]
    assert all(r.website and not r.website.endswith("/") for r in got)
