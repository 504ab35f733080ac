"""Laws of the list operators: idempotent dedupes and caps, funnel counts that chain."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.operators import contacts, speakers


@pytest.fixture(scope="module")
def speaker_rows(spark, data_dir):
    return tables.load(spark, os.path.join(data_dir, "odd"), "speaker_rows")


@pytest.fixture(scope="module")
def enriched(spark, data_dir):
    return tables.load(spark, os.path.join(data_dir, "odd"), "enriched_contacts")


def _keys(df):
    return sorted((r.run_id, r.ord) for r in df.select("run_id", "ord").collect())


def _again(rows, keyed):
    return rows.join(keyed.select("run_id", "ord"), ["run_id", "ord"], "left_semi")


@pytest.mark.parametrize(
    "op", [speakers.dedupe_page, speakers.dedupe_event, speakers.dedupe_speakers, speakers.cap_per_event]
)
def test_speaker_operators_are_idempotent(speaker_rows, op):
    once = op(speaker_rows)
    twice = op(_again(speaker_rows, once))
    assert _keys(once) == _keys(twice)


def test_clean_contacts_is_idempotent_and_unique_per_email(enriched):
    once = contacts.clean_contacts(enriched)
    twice = contacts.clean_contacts(_again(enriched, once))
    assert _keys(once) == _keys(twice)
    dup = once.groupBy("run_id", "email").count().filter("count > 1").count()
    assert dup == 0


def test_funnel_counts_chain(enriched):
    funnel = {(r.run_id, r.step_no): r for r in contacts.stage_funnel(enriched).collect()}
    sizes = {r.run_id: r.n for r in enriched.groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    clean = {r.run_id: r.n for r in contacts.clean_contacts(enriched).groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    for run, n in sizes.items():
        steps = [funnel[(run, i)] for i in range(1, 5)]
        assert steps[0].rows_in == n
        for a, b in zip(steps, steps[1:]):
            assert b.rows_in == a.rows_out and a.rows_out <= a.rows_in
        assert steps[-1].rows_out == clean.get(run, 0)


def test_master_upserts_equal_one_merge(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    runs = tables.load(spark, root, "stage_runs")
    clean = contacts.clean_contacts(tables.load(spark, root, "enriched_contacts"))
    ids = sorted(r.run_id for r in clean.select("run_id").distinct().collect())
    half = ids[: len(ids) // 2]
    path = str(tmp_path / "master")
    contacts.upsert_contact_master(clean.filter(F.col("run_id").isin(half)), runs, path)
    contacts.upsert_contact_master(clean.filter(~F.col("run_id").isin(half)), runs, path)
    # Re-applying runs changes nothing.
    merged = contacts.upsert_contact_master(clean.filter(F.col("run_id").isin(half)), runs, path)
    want = contacts.merge_contact_master(clean, runs)
    assert sorted(map(tuple, contacts.master_view(merged).collect())) == sorted(map(tuple, want.collect()))
