"""Plan shape: no Python outside the page pass, no cartesian products, pushed-down scans."""

from __future__ import annotations

import os
import re

import pytest

from contactflow import tables
from contactflow.operators import contacts, matching, pages, reports, speakers


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def clean_contacts(spark, root):
    return contacts.clean_contacts(tables.load(spark, root, "enriched_contacts"))


def enrich_speakers(spark, root):
    return matching.enrich_speakers(tables.load(spark, root, "speaker_rows"), tables.load(spark, root, "directory_people"))


@pytest.mark.parametrize(
    "job",
    [
        clean_contacts,
        contacts.stage_funnel_job,
        enrich_speakers,
        matching.match_rate_by_event_job,
        speakers.dedupe_event_job,
        reports.top_companies_per_event_job,
    ],
)
def test_jvm_only_and_no_cartesian(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(contacts.require_email_job(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<run_id:bigint,ord:bigint,email:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    a = sorted(map(tuple, contacts.clean_contacts_job(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, contacts.clean_contacts_job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def _formatted(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_reduced_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    # Keep-first: a partial aggregate sits below the exchange.
    plan = _formatted(speakers.dedupe_event_job(spark, root))
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning")
    # First-N cap: the group limit runs on the map side as well as after the exchange.
    plan = _formatted(speakers.cap_per_event_job(spark, root))
    assert plan.count("WindowGroupLimit") >= 2


def test_copies_fold_with_a_hash_aggregate(spark, data_dir):
    plan = _formatted(speakers.read_stage_job(spark, os.path.join(data_dir, "sf0.01")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("job", [pages.extract_people_job, pages.markdown_people_job])
def test_no_filter_repeats_the_extraction_rules(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert all(len(line) < 500 for line in filters)
