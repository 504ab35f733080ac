"""Writers: catalog envelopes, discovered snapshots and campaign stage tables."""

from __future__ import annotations

import os

from contactflow import tables
from contactflow.operators import catalog


def test_catalog_envelopes_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    events = catalog.read_catalog(tables.load(spark, root, "catalog_snapshots"))
    envelopes = catalog.write_catalog(events)
    catalog.write_catalog_files(envelopes, str(tmp_path / "snapshots"))
    back = spark.read.json(str(tmp_path / "snapshots"))
    assert back.count() == envelopes.count() == events.select("snapshot_id").distinct().count()
    sizes = {r.snapshot_id: len(r.events) for r in back.collect()}
    want = {r.snapshot_id: r.n for r in events.groupBy("snapshot_id").count().withColumnRenamed("count", "n").collect()}
    assert sizes == want


def test_discovered_snapshots_and_errors(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    responses = tables.load(spark, root, "discovery_responses")
    catalog.write_discovered_snapshots(responses, str(tmp_path / "found"))
    parsed = catalog.parse_responses(responses)
    written = spark.read.json(str(tmp_path / "found" / "snapshots")).count()
    errors = spark.read.parquet(str(tmp_path / "found" / "errors")).count()
    with_events = catalog.discover_catalog(responses).select("response_id").distinct().count()
    assert written == with_events
    assert errors == parsed.filter("not ok").count()
    assert written + errors <= parsed.count()
