"""Run reports: counts, funnels, rankings and distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import sqltext as Q
from contactflow.functions import text as T
from contactflow.operators.keep import distinct_rows
from contactflow.schemas import CONTACT_COLUMNS

# log2 of the nominal entries of the theta sketches. Below 2**14 distinct keys
# a theta sketch is exact; above it the relative standard error is about
# 1/sqrt(2**14) = 0.8%, far inside a 5% tolerance.
SKETCH_LG_ENTRIES = 14


def run_summary(speaker_rows: DataFrame) -> DataFrame:
    """Per run: rows, distinct event names and distinct non-blank companies."""
    rows = distinct_rows(speaker_rows.select("run_id", "ord", "event_name", "company_name"))
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_name").alias("n_events"),
        F.count_distinct(F.when(~T.is_blank("company_name"), F.col("company_name"))).alias("n_companies"),
    )


def _person_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_f": F.lower(T.strip("speaker_first_name")),
            "_l": F.lower(T.strip("speaker_last_name")),
            "_c": F.lower(T.strip("company_name")),
        }
    )


def approx_people_per_event(speaker_rows: DataFrame) -> DataFrame:
    """Estimated distinct people per event over all runs.

    A theta sketch per event: exact below its nominal size, mergeable across
    partitions and runs, and a fixed few kilobytes per event however hot the
    event is.
    """
    keyed = _person_key(speaker_rows.filter(F.col("event_name").isNotNull())).filter(
        (F.col("_f") != "") | (F.col("_l") != "") | (F.col("_c") != "")
    )
    person = F.to_json(F.array("_f", "_l", "_c"))
    return keyed.groupBy("event_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(person, SKETCH_LG_ENTRIES))
        .cast("double")
        .alias("approx_people")
    )


def approx_emails_per_campaign(history: DataFrame) -> DataFrame:
    """Estimated distinct email keys and exact row count per campaign."""
    key = F.lower(T.strip("email"))
    return history.groupBy("campaign").agg(
        F.theta_sketch_estimate(
            F.theta_sketch_agg(F.when(key != "", key), SKETCH_LG_ENTRIES)
        )
        .cast("double")
        .alias("approx_emails"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def top_companies_per_event(speaker_rows: DataFrame, k: int = 10) -> DataFrame:
    """Per event, the ``k`` companies with the most distinct speakers.

    Distinct (event, company, person) keys are found by aggregation first, so
    the hot event is pre-reduced map-side; the ranking window then sees one
    row per (event, company) and trims to ``k`` before its shuffle.
    """
    rows = distinct_rows(
        speaker_rows.select("run_id", "ord", "event_name", "company_name", "speaker_first_name", "speaker_last_name")
    ).filter(F.col("event_name").isNotNull())
    keyed = rows.select(
        "event_name",
        T.norm("company_name").alias("company_key"),
        F.lower(T.strip("speaker_first_name")).alias("_f"),
        F.lower(T.strip("speaker_last_name")).alias("_l"),
    ).filter(F.col("company_key") != "")
    per_company = (
        keyed.distinct()
        .groupBy("event_name", "company_key")
        .agg(F.count(F.lit(1)).alias("n_speakers"))
    )
    w = Window.partitionBy("event_name").orderBy(
        F.col("n_speakers").desc(), F.col("company_key").cast("binary")
    )
    ranked = per_company.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("event_name", F.col("rank").cast("int"), "company_key", "n_speakers")


def repeat_speakers(speaker_rows: DataFrame) -> DataFrame:
    """People (by normalised first and last name) at two or more events."""
    keyed = speaker_rows.select(
        T.norm("speaker_first_name").alias("first_key"),
        T.norm("speaker_last_name").alias("last_key"),
        "event_name",
        "scraped_at",
    ).filter((F.col("first_key") != "") | (F.col("last_key") != ""))
    return (
        keyed.groupBy("first_key", "last_key")
        .agg(
            F.count_distinct("event_name").alias("n_events"),
            F.min("scraped_at").alias("first_seen"),
        )
        .filter(F.col("n_events") >= 2)
    )


def stamp_run(stage_runs: DataFrame) -> DataFrame:
    """Run label: prefix (``events`` when blank), ``_``, start time to the minute (UTC)."""
    prefix = F.when(T.is_blank("prefix"), F.lit("events")).otherwise(F.col("prefix"))
    utc = F.to_utc_timestamp(F.col("started_at"), F.current_timezone())
    stamp = F.date_format(utc, "yyyy-MM-dd_HHmm")
    return stage_runs.select("run_id", F.concat(prefix, F.lit("_"), stamp).alias("label"))


def newest_run(stage_runs: DataFrame, stages: tuple[str, ...] = ("speakers",)) -> DataFrame:
    """The one newest run among the given stages (greatest ``started_at``, then ``run_id``).

    An aggregate with a single output row, so joining it to a large table is a
    broadcast of a proven one-row side.
    """
    return (
        stage_runs.filter(F.col("stage").isin(*stages))
        .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
        .filter(F.col("run_id").isNotNull())
    )


def latest_run_preview(
    stage_runs: DataFrame, speaker_rows: DataFrame, n: int = 500
) -> DataFrame:
    """The first ``n`` rows of the newest speakers run.

    Rows are limited with a top-``n`` sort (``TakeOrderedAndProject``), so
    only ``n`` rows per partition travel to the final task.
    """
    cols = ["speaker_first_name", "speaker_last_name", "speaker_title", "company_name", "event_name", "source_url"]
    rows = distinct_rows(
        speaker_rows.select("run_id", "ord", *cols).join(
            F.broadcast(newest_run(stage_runs, ("speakers",))), "run_id", "left_semi"
        )
    )
    return rows.orderBy("ord").limit(n).select("run_id", "ord", *[T.nz(c).alias(c) for c in cols])


def latest_snapshot(stage_runs: DataFrame, enriched: DataFrame) -> DataFrame:
    """All rows of the newest enriched run, as export contact columns.

    Clean runs are left out, so a run's cleaned copy never shadows the
    enriched list it came from.
    """
    rows = enriched.join(F.broadcast(newest_run(stage_runs, ("enriched",))), "run_id", "left_semi")
    return rows.select("run_id", "ord", *[T.nz(c).alias(c) for c in CONTACT_COLUMNS])


# Jobs over a folder of tables -------------------------------------------------


def latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshot(tables.load(spark, root, "stage_runs"), tables.load(spark, root, "enriched_contacts"))


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return run_summary(tables.load(spark, root, "speaker_rows"))


def approx_people_per_event_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_people_per_event(tables.load(spark, root, "speaker_rows"))


def approx_emails_per_campaign_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_emails_per_campaign(tables.load(spark, root, "export_history"))


def top_companies_per_event_job(spark: SparkSession, root: str) -> DataFrame:
    return top_companies_per_event(tables.load(spark, root, "speaker_rows"))


def repeat_speakers_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_speakers(tables.load(spark, root, "speaker_rows"))


def stamp_run_job(spark: SparkSession, root: str) -> DataFrame:
    return stamp_run(tables.load(spark, root, "stage_runs"))


def latest_run_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_run_preview(
        tables.load(spark, root, "stage_runs"), tables.load(spark, root, "speaker_rows")
    )



# DuckDB SQL stating what each job returns, compared with the job in tests ----

RUN_COUNTS_SQL = f"""
SELECT run_id, count(*), count(DISTINCT event_name),
  count(DISTINCT CASE WHEN NOT {Q.blank('company_name')} THEN company_name END)
FROM {Q.DISTINCT_SPEAKERS} GROUP BY run_id
"""

TOP_10_COMPANIES_SQL = f"""
WITH k AS (
  SELECT DISTINCT event_name, {Q.norm('company_name')} AS company_key,
    lower({Q.strip('speaker_first_name')}) AS f, lower({Q.strip('speaker_last_name')}) AS l
  FROM {Q.DISTINCT_SPEAKERS} WHERE event_name IS NOT NULL),
c AS (
  SELECT event_name, company_key, count(*) AS n_speakers FROM k
  WHERE company_key <> '' GROUP BY ALL)
SELECT event_name,
  CAST(row_number() OVER (PARTITION BY event_name
    ORDER BY n_speakers DESC, company_key) AS INTEGER) AS rank,
  company_key, n_speakers
FROM c QUALIFY rank <= 10
"""

REPEAT_SPEAKERS_SQL = f"""
SELECT {Q.norm('speaker_first_name')} AS first_key, {Q.norm('speaker_last_name')} AS last_key,
  count(DISTINCT event_name) AS n_events, min(scraped_at) AS first_seen
FROM speaker_rows WHERE first_key <> '' OR last_key <> ''
GROUP BY ALL HAVING n_events >= 2
"""

RUN_LABELS_SQL = f"""
SELECT run_id, CASE WHEN {Q.blank('prefix')} THEN 'events' ELSE prefix END || '_'
  || strftime(timezone('UTC', started_at), '%Y-%m-%d_%H%M')
FROM stage_runs
"""

NEWEST_RUN_FIRST_500_SQL = f"""
WITH newest AS (
  SELECT run_id FROM stage_runs WHERE stage = 'speakers'
  ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT run_id, ord, {', '.join(Q.nz(c) for c in ('speaker_first_name', 'speaker_last_name', 'speaker_title', 'company_name', 'event_name', 'source_url'))}
FROM {Q.DISTINCT_SPEAKERS} WHERE run_id IN (SELECT run_id FROM newest)
ORDER BY ord LIMIT 500
"""

PEOPLE_PER_EVENT_SQL = f"""
SELECT event_name, CAST(count(DISTINCT [f, l, c]) AS DOUBLE) FROM (
  SELECT event_name, lower({Q.strip('speaker_first_name')}) AS f,
    lower({Q.strip('speaker_last_name')}) AS l, lower({Q.strip('company_name')}) AS c
  FROM speaker_rows WHERE event_name IS NOT NULL)
WHERE f <> '' OR l <> '' OR c <> ''
GROUP BY event_name
"""

EMAILS_PER_CAMPAIGN_SQL = f"""
SELECT campaign,
  CAST(count(DISTINCT CASE WHEN NOT {Q.blank('email')} THEN lower({Q.strip('email')}) END) AS DOUBLE),
  count(*)
FROM export_history GROUP BY campaign
"""

NEWEST_ENRICHED_RUN_SQL = f"""
WITH newest AS (
  SELECT run_id FROM stage_runs WHERE stage = 'enriched'
  ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT run_id, ord, {', '.join(f"{Q.nz(c)} AS {c}" for c in CONTACT_COLUMNS)}
FROM enriched_contacts WHERE run_id IN (SELECT run_id FROM newest)
"""

SQL_CASES = [
    (latest_snapshot_job, NEWEST_ENRICHED_RUN_SQL),
    (run_summary_job, RUN_COUNTS_SQL),
    (top_companies_per_event_job, TOP_10_COMPANIES_SQL),
    (repeat_speakers_job, REPEAT_SPEAKERS_SQL),
    (stamp_run_job, RUN_LABELS_SQL),
    (latest_run_preview_job, NEWEST_RUN_FIRST_500_SQL),
    (approx_people_per_event_job, PEOPLE_PER_EVENT_SQL),
    (approx_emails_per_campaign_job, EMAILS_PER_CAMPAIGN_SQL),
]
