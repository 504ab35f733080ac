"""Stage CSV files: written per run, read back to the same rows, replaced on rewrite."""

from __future__ import annotations

import os
import tempfile
import threading
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.operators.keep import nulls_to_empty
from contactflow.schemas import SPEAKER_COLUMNS
from contactflow.sources import files
from contactflow.sources.files import file_name_of, write_csv_files
from contactflow.sources.stages import read_stage_files, speaker_stage_rows, write_stage_files


def test_round_trip_and_rewrite(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = speaker_stage_rows(tables.load(spark, root, "stage_runs"), tables.load(spark, root, "speaker_rows"))
    out = tempfile.mkdtemp(prefix="stage-files-")
    counts = write_stage_files(rows, out)
    counts2 = write_stage_files(rows, out)
    assert sorted(counts.collect()) == sorted(counts2.collect())
    back = read_stage_files(spark, out)
    expected = nulls_to_empty(rows.select(*SPEAKER_COLUMNS, "file_name"), SPEAKER_COLUMNS)
    got = nulls_to_empty(back, SPEAKER_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    per_file = {r.file_name: r.n for r in back.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert per_file == {r.file_name: r.n_lines for r in counts.collect()}
    assert {f for f in os.listdir(out) if not f.startswith(".")} == set(per_file)


def test_files_keep_their_names_and_a_failed_run_changes_nothing(spark, tmp_path):
    names = ["a b.csv", "50% é=漢.csv", "x&y;z.csv"]
    rows = spark.createDataFrame([(n, i, f"{n}, {i}\n") for n in names for i in (2, 10, 1)], "name string, at int, cell string")
    write_csv_files(rows, str(tmp_path), "name", ["at"], ["cell"])
    for n in names:
        assert (tmp_path / n).read_text() == "cell\n" + "".join(f'"{n}, {i}\n"\n' for i in (1, 2, 10))
    broken = rows.withColumn("cell", F.when(F.col("at") == 1, F.raise_error(F.lit("made to fail"))).otherwise("new"))
    with pytest.raises(Exception, match="made to fail"):
        write_csv_files(broken, str(tmp_path), "name", ["at"], ["cell"])
    assert "new" not in "".join((tmp_path / n).read_text() for n in names)
    write_csv_files(rows.where("at = 2 and name <> 'x&y;z.csv'"), str(tmp_path), "name", ["at"], ["cell"])
    assert (tmp_path / "a b.csv").read_text() == 'cell\n"a b.csv, 2\n"\n' and (tmp_path / "x&y;z.csv").exists()


def test_each_text_has_its_own_file_name(spark):
    texts = ["a/b", "a b", "é" * 300, "é" * 299, "..", ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(file_name_of("t")).collect()]
    assert len(set(got)) == len(texts) and all("/" not in n and len(n) <= 160 for n in got)


def test_files_are_put_in_place_side_by_side(spark, tmp_path, monkeypatch):
    movers = set()
    monkeypatch.setattr(files, "unquote", lambda text: movers.add(threading.current_thread()) or unquote(text))
    rows = spark.range(40).selectExpr("id || '.csv' name", "id at", "id || '' cell")
    for _ in range(2):  # new files, then replaced ones
        write_csv_files(rows, str(tmp_path), "name", ["at"], ["cell"])
        assert {p.name: p.read_text() for p in tmp_path.glob("*.csv")} == {f"{i}.csv": f"cell\n{i}\n" for i in range(40)}
    assert len(movers) > 1 and threading.main_thread() not in movers
