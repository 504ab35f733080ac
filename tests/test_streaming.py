"""Streams stopped and restarted over growing input end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from contactflow import tables
from contactflow.operators import contacts
from contactflow.schemas import CONTACT_COLUMNS
from contactflow.streaming import incremental as S


def _split_table(spark, root, name, parts):
    """Copy a table into a fresh folder as ``parts`` files, written one at a time."""
    df = tables.load(spark, root, name)
    folder = tempfile.mkdtemp(prefix=f"{name}-")
    pieces = df.randomSplit([1.0] * parts, seed=7)
    return folder, pieces


def test_incremental_cleaning_survives_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    folder, pieces = _split_table(spark, root, "enriched_contacts", 2)
    schema = tables.load(spark, root, "enriched_contacts").schema
    runs = tables.load(spark, root, "stage_runs")
    work = tempfile.mkdtemp(prefix="ingest-")
    for i, piece in enumerate(pieces):
        piece.write.mode("append").parquet(folder)
        # A new query object each time: the checkpoint carries the progress.
        S.clean_new_runs(S.read_stream(spark, folder, schema), runs, f"{work}/out", f"{work}/staging", f"{work}/ckpt")
    got = spark.read.parquet(f"{work}/out").select("run_id", "ord", *CONTACT_COLUMNS)
    enriched_runs = runs.filter(F.col("stage") == "enriched").select("run_id")
    want = contacts.clean_contacts(tables.load(spark, root, "enriched_contacts").join(enriched_runs, "run_id", "left_semi"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_first_seen_emits_each_key_once(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    folder, pieces = _split_table(spark, root, "export_history", 3)
    schema = tables.load(spark, root, "export_history").schema
    work = tempfile.mkdtemp(prefix="first-seen-")
    for piece in pieces:
        piece.write.mode("append").parquet(folder)
        S.first_seen_emails(S.read_stream(spark, folder, schema), f"{work}/firsts", f"{work}/counts", f"{work}/ckpt")
    firsts = spark.read.parquet(f"{work}/firsts")
    assert firsts.count() == firsts.select("email_key").distinct().count()
    counts = spark.read.parquet(f"{work}/counts").groupBy("email_key").agg(F.max("n_rows").alias("n"))
    want = S.email_keys(tables.load(spark, root, "export_history")).groupBy("email_key").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))
    assert {r.email_key for r in firsts.collect()} == {r.email_key for r in want.collect()}


def test_horizon_dedupe_does_not_depend_on_batches(spark):
    # Made-up export rows: (id, email, day exported, day received) in March 2026.
    rows = [(1, "a@x.example", 10, 10), (2, "B@x.example ", 10, 10), (3, "a@x.example", 11, 11), (4, "c@x.example", 5, 20)]
    rows += [(5, " A@X.example", 20, 20), (6, "a@x.example", 21, 21), (7, None, 9, 9), (8, "a@x.example", 10, 9)]
    schema = "history_id bigint, email string, campaign string, exported_at timestamp, received_at timestamp"
    results = []
    for pieces in (1, 8):
        folder, work = tempfile.mkdtemp(prefix="horizon-in-"), tempfile.mkdtemp(prefix="horizon-")
        for n in range(pieces):
            df = spark.createDataFrame([(i, e, "c", a, b) for i, e, a, b in rows[n::pieces]], "history_id bigint, email string, campaign string, a int, b int")
            days = [F.make_timestamp(F.lit(2026), F.lit(3), c, F.lit(0), F.lit(0), F.lit(0)).alias(name) for c, name in ((F.col("a"), "exported_at"), (F.col("b"), "received_at"))]
            df.select("history_id", "email", "campaign", *days).coalesce(1).write.mode("append").parquet(folder)
            if pieces == 1 or n in (2, 7):  # stopped and restarted in between
                S.first_seen_within(S.read_stream(spark, folder, schema), f"{work}/out", f"{work}/ckpt")
        found = S._first_of_each(spark.read.parquet(f"{work}/out")).collect()
        results.append(sorted((r.email_key, r.history_id) for r in found))
    assert results[0] == results[1] == [("a@x.example", 5), ("a@x.example", 8), ("b@x.example", 2)]


def test_batches_without_enriched_runs_pass(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    enriched = tables.load(spark, root, "enriched_contacts")
    folder, work = tempfile.mkdtemp(prefix="runs-in-"), tempfile.mkdtemp(prefix="runs-")
    enriched.limit(5).write.mode("append").parquet(folder)
    runs = spark.createDataFrame([(-1, "enriched")], "run_id bigint, stage string")
    S.clean_new_runs(S.read_stream(spark, folder, enriched.schema), runs, f"{work}/clean", f"{work}/staging", f"{work}/ckpt")
    assert not os.path.exists(f"{work}/clean")


def test_streamed_page_people_equal_batch_extraction(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    folder, pieces = _split_table(spark, root, "crawled_pages", 2)
    schema = tables.load(spark, root, "crawled_pages").schema
    work = tempfile.mkdtemp(prefix="page-people-")
    for piece in pieces:
        piece.write.mode("append").parquet(folder)
        S.stream_people(S.read_stream(spark, folder, schema), f"{work}/people", f"{work}/errors", f"{work}/ckpt")
    cols = ["fetch_id", "pos", "tier", "first_name", "last_name", "title", "company", "linkedin"]
    got = spark.read.parquet(f"{work}/people").select(*cols)
    from contactflow.operators import pages

    want = pages.extract_people(pages.page_facts(tables.load(spark, root, "crawled_pages"))).select(*cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_cleaned_files_follow_the_batches_and_not_the_runs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    runs = tables.load(spark, root, "stage_runs").filter("stage = 'enriched'")
    rows = tables.load(spark, root, "enriched_contacts").join(runs.select("run_id"), "run_id", "left_semi")
    first, second, *others = sorted(r.run_id for r in rows.select("run_id").distinct().collect())
    assert len(others) > 2
    folder, work = tempfile.mkdtemp(prefix="runs-in-"), tempfile.mkdtemp(prefix="runs-")
    late = (F.col("run_id") == first) & (F.col("ord") % 2 == 0)
    # the last rows of the first run come after all other runs
    for piece in (rows.filter(F.col("run_id").isin(first, *others) & ~late), rows.filter(F.col("run_id") == second), rows.filter(late)):
        piece.write.mode("append").parquet(folder)
        S.clean_new_runs(S.read_stream(spark, folder, rows.schema), runs, f"{work}/out", f"{work}/staging", f"{work}/ckpt")
    got = spark.read.parquet(f"{work}/out").select("run_id", "ord", *CONTACT_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, contacts.clean_contacts(rows).collect()))
    assert sorted(f for f in os.listdir(f"{work}/out") if "=" in f) == ["first_batch=0", "first_batch=1"]
