"""Stage files: each staged run exported as one CSV file named after the run, with the stage's header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.operators.keep import distinct_rows
from contactflow.schemas import SPEAKER_COLUMNS
from contactflow.sources.files import CSV_OPTIONS, write_csv_files


def speaker_stage_rows(stage_runs: DataFrame, speaker_rows: DataFrame) -> DataFrame:
    """Distinct rows of every ``speakers`` run, with the run's file name."""
    runs = stage_runs.filter(F.col("stage") == "speakers").select("run_id", "file_name")
    rows = distinct_rows(speaker_rows.select("run_id", "ord", *SPEAKER_COLUMNS))
    return rows.join(runs, "run_id")


def write_stage_files(stage_rows: DataFrame, path: str) -> DataFrame:
    """Write each run to ``path/<file_name>``, replacing an earlier export of the run.

    Returns ``run_id, file_name, n_lines``, counted from the files.
    """
    write_csv_files(stage_rows, path, "file_name", ["ord"], SPEAKER_COLUMNS)
    names = stage_rows.select("run_id", "file_name").distinct()
    counts = read_stage_files(stage_rows.sparkSession, path).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    return names.join(counts, "file_name").select("run_id", "file_name", "n_lines")


def read_stage_files(spark: SparkSession, path: str) -> DataFrame:
    """The 14 speaker columns of all stage files, and each row's ``file_name``.

    ``multiLine`` keeps quoted line breaks inside their cell; the header of
    each file names its columns.
    """
    schema = ", ".join(f"{c} string" for c in SPEAKER_COLUMNS)
    rows = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").schema(schema).csv(path)
    return rows.select("*", F.col("_metadata.file_name").alias("file_name"))


def write_stage_job(spark: SparkSession, root: str) -> DataFrame:
    rows = speaker_stage_rows(tables.load(spark, root, "stage_runs"), tables.load(spark, root, "speaker_rows"))
    return write_stage_files(rows, tables.scratch_dir(spark, "stage_files"))
