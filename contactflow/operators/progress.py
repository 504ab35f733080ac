"""How far each known event has come, from discovery to export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import sqltext as Q
from contactflow.functions import text as T
from contactflow.operators import catalog as C
from contactflow.operators.contacts import email_key
from contactflow.operators.keep import distinct_rows

COUNTS = ("n_snapshots", "n_picks", "n_speakers", "n_enriched", "n_contacts", "n_exported")


def event_progress(events: DataFrame, picks: DataFrame, speaker_rows: DataFrame, enriched: DataFrame, history: DataFrame) -> DataFrame:
    """One row per event name, ignoring case and spacing, with its counts at each stage and the furthest stage reached.

    Every table is counted by itself, so a large event never meets another
    table's rows; the small per-event counts are then added up.
    """
    key = lambda c: T.norm(c).alias("event_key")
    exported = history.select(email_key().alias("_email")).where("_email != ''").distinct()
    emails = enriched.select(key("event_name"), email_key().alias("_email")).where("_email != ''").distinct()
    sent = emails.join(exported, "_email", "left_semi")
    parts = {
        "n_snapshots": events.select(key("name"), "snapshot_id").distinct(),
        "n_picks": C.select_events(picks, events).select(key("name")),
        "n_speakers": distinct_rows(speaker_rows.select("run_id", "ord", "event_name")).select(key("event_name")),
        "n_enriched": enriched.select(key("event_name")),
        "n_contacts": emails,
        "n_exported": sent,
    }
    counted = [rows.groupBy("event_key").agg(F.count(F.lit(1)).alias(name)) for name, rows in parts.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted).where("event_key != ''")
    total = every.groupBy("event_key").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    stage = F.when(F.col("n_exported") > 0, "exported").when(F.col("n_enriched") > 0, "enriched").when(F.col("n_speakers") > 0, "staged")
    return total.select("event_key", stage.when(F.col("n_picks") > 0, "picked").otherwise("discovered").alias("stage"), *COUNTS)


def event_progress_job(spark: SparkSession, root: str) -> DataFrame:
    snapshots, *others = (tables.load(spark, root, t) for t in ("catalog_snapshots", "event_picks", "speaker_rows", "enriched_contacts", "export_history"))
    return event_progress(C.read_catalog(snapshots), *others)


# DuckDB SQL stating what the job returns, compared with it in tests ----

_KEY, _EMAIL = Q.norm("event_name"), f"lower({Q.strip('email')})"

EVENT_STAGES_SQL = f"""
WITH e AS ({C.CATALOG_EVENTS_SQL}), p AS ({C.PICKED_EVENTS_SQL}),
m AS (SELECT DISTINCT {_KEY} AS k, {_EMAIL} AS email FROM enriched_contacts WHERE NOT {Q.blank('email')}),
r AS (
  SELECT {Q.norm('name')} AS k, 'snapshot' AS what, count(DISTINCT snapshot_id) AS n FROM e GROUP BY 1
  UNION ALL SELECT {Q.norm('name')}, 'pick', count(*) FROM p GROUP BY 1
  UNION ALL SELECT {_KEY}, 'speaker', count(*) FROM {Q.DISTINCT_SPEAKERS} GROUP BY 1
  UNION ALL SELECT {_KEY}, 'enriched', count(*) FROM enriched_contacts GROUP BY 1
  UNION ALL SELECT k, 'contact', count(*) FROM m GROUP BY 1
  UNION ALL SELECT k, 'exported', count(*) FROM m WHERE email IN (SELECT {_EMAIL} FROM export_history) GROUP BY 1),
s AS (
  SELECT k, {', '.join(f"coalesce(sum(n) FILTER (what = '{w}'), 0)::BIGINT AS {w}s" for w in ('snapshot', 'pick', 'speaker', 'enriched', 'contact', 'exported'))}
  FROM r WHERE k <> '' GROUP BY k)
SELECT k, CASE WHEN exporteds > 0 THEN 'exported' WHEN enricheds > 0 THEN 'enriched' WHEN speakers > 0 THEN 'staged'
  WHEN picks > 0 THEN 'picked' ELSE 'discovered' END, * EXCLUDE (k) FROM s
"""

SQL_CASES = [(event_progress_job, EVENT_STAGES_SQL)]
