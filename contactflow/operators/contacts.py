"""Operators over enriched contact lists and the export contact list.

An enriched run is a speaker run matched to the directory: one row per matched
speaker with directory values and event context, ordered by ``ord``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import sqltext as Q
from contactflow.functions import text as T
from contactflow.operators.keep import cap_first_n, keep_first
from contactflow.schemas import CONTACT_COLUMNS


def require_email(enriched: DataFrame) -> DataFrame:
    """Rows with an email that is not null and not only whitespace."""
    return enriched.filter(~T.is_blank("email"))


def exclude_titles(
    enriched: DataFrame, keywords: Sequence[str] = T.DEFAULT_EXCLUDED_TITLES
) -> DataFrame:
    """Drop rows whose title holds an excluded keyword as a whole word."""
    return enriched.filter(~T.title_excluded("title", keywords))


def dedupe_emails(enriched: DataFrame, payload: Sequence[str] | None = None) -> DataFrame:
    """First row per run and exact email (case and blanks kept).

    All null emails of a run form one value.
    """
    payload = list(payload) if payload is not None else [c for c in enriched.columns if c not in ("run_id", "ord")]
    return keep_first(enriched, ["run_id", "email"], ["run_id", "ord"], payload)


def cap_per_event(enriched: DataFrame, n: int = 200) -> DataFrame:
    """First ``n`` rows per run and exact event name (null is one group)."""
    return cap_first_n(enriched, ["run_id", "event_name"], n)


def to_contacts(enriched: DataFrame) -> DataFrame:
    """The 14 export columns (plus run and position), null text as ``""``."""
    return enriched.select(
        "run_id", "ord", *[T.nz(c).alias(c) for c in CONTACT_COLUMNS]
    )


def clean_contacts(
    enriched: DataFrame,
    keywords: Sequence[str] = T.DEFAULT_EXCLUDED_TITLES,
    cap: int = 200,
) -> DataFrame:
    """Enriched runs to export contact lists.

    Per run: drop blank emails, drop excluded titles, keep the first row per
    exact email, then keep the first ``cap`` rows per event name. The dedupe
    precedes the cap, so repeated emails never use up cap slots.
    """
    rows = enriched.select("run_id", "ord", *CONTACT_COLUMNS)
    rows = exclude_titles(require_email(rows), keywords)
    rows = dedupe_emails(rows, CONTACT_COLUMNS)
    rows = cap_per_event(rows, cap)
    return to_contacts(rows)


CLEAN_STEPS = ("require_email", "exclude_titles", "dedupe_emails", "cap_per_event")


def stage_funnel(
    enriched: DataFrame,
    keywords: Sequence[str] = T.DEFAULT_EXCLUDED_TITLES,
    cap: int = 200,
) -> DataFrame:
    """Rows entering and leaving each cleaning step, per run.

    Four rows per run present in the input, zeros included; each step's
    ``rows_in`` equals the previous step's ``rows_out``.
    """
    rows = enriched.select("run_id", "ord", "email", "title", "event_name")
    email_ok = ~T.is_blank("email")
    title_ok = ~T.title_excluded("title", keywords)
    counts = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n0"),
        F.count(F.when(email_ok, 1)).alias("n1"),
        F.count(F.when(email_ok & title_ok, 1)).alias("n2"),
    )
    kept = rows.filter(email_ok & title_ok)
    deduped = dedupe_emails(kept, ["event_name"])
    n3 = deduped.groupBy("run_id").agg(F.count(F.lit(1)).alias("n3"))
    n4 = cap_per_event(deduped, cap).groupBy("run_id").agg(F.count(F.lit(1)).alias("n4"))
    joined = (
        counts.join(n3, "run_id", "left")
        .join(n4, "run_id", "left")
        .fillna(0, ["n3", "n4"])
    )
    steps = F.array(
        *[
            F.struct(
                F.lit(name).alias("step"),
                F.lit(i + 1).alias("step_no"),
                F.col(f"n{i}").cast("bigint").alias("rows_in"),
                F.col(f"n{i + 1}").cast("bigint").alias("rows_out"),
            )
            for i, name in enumerate(CLEAN_STEPS)
        ]
    )
    return joined.select("run_id", F.inline(steps))


def first_per_company(enriched: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows per run and normalised company; blank companies uncapped."""
    rows = enriched.withColumn("_co", T.norm("company_name"))
    blank = rows.filter(F.col("_co") == "")
    named = cap_first_n(rows.filter(F.col("_co") != ""), ["run_id", "_co"], n)
    return named.unionByName(blank).drop("_co")


def cap_per_company(enriched: DataFrame, n: int) -> DataFrame:
    """``run_id, ord, company_name`` of the first ``n`` rows per run and company."""
    return first_per_company(enriched.select("run_id", "ord", "company_name"), n)


def email_key(c: str = "email") -> F.Column:
    """Email as a suppression key: stripped of Unicode whitespace, lowercased."""
    return F.lower(T.strip(c))


def suppress_known(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Contacts whose email key was never exported to any campaign.

    A left-anti join on the key; the history side is reduced to distinct
    non-blank keys first, so repeated exports add nothing to the shuffle.
    """
    known = (
        history.select(email_key().alias("_key"))
        .filter(F.col("_key") != "")
        .distinct()
    )
    keyed = contacts.withColumn("_key", email_key())
    return keyed.join(known, "_key", "left_anti").drop("_key")


def merge_contact_master(contacts: DataFrame, stage_runs: DataFrame) -> DataFrame:
    """One master row per email key; later runs replace earlier values.

    Runs apply in ``started_at``, then ``run_id`` order and rows within a run in
    ``ord`` order, so the master row is the last applied contact and
    ``first_run_id`` names the run of the first. Applying a run twice yields
    the same rows. Written as one aggregation with map-side combine, so a key
    repeated across many runs costs one row per partition in the shuffle.
    """
    runs = stage_runs.select("run_id", "started_at")
    keyed = (
        contacts.withColumn("email_key", email_key())
        .filter(F.col("email_key") != "")
        .join(runs, "run_id", "left")
    )
    order = F.struct("started_at", "run_id", "ord")
    last = F.max_by(
        F.struct("run_id", "first_name", "last_name", "title", "company_name", "event_name"), order
    )
    first = F.min_by(F.col("run_id"), order)
    merged = keyed.groupBy("email_key").agg(last.alias("_last"), first.alias("first_run_id"))
    return merged.select(
        "email_key",
        "first_run_id",
        F.col("_last.run_id").alias("last_run_id"),
        "_last.first_name",
        "_last.last_name",
        "_last.title",
        "_last.company_name",
        "_last.event_name",
    )


MASTER_VALUES = ("first_name", "last_name", "title", "company_name", "event_name")


def _master_rows(contacts: DataFrame, stage_runs: DataFrame) -> DataFrame:
    """Contacts in master form: key, the order of application, and the values."""
    runs = stage_runs.select("run_id", "started_at")
    keyed = (
        contacts.withColumn("email_key", email_key())
        .filter(F.col("email_key") != "")
        .join(runs, "run_id", "left")
    )
    order = F.struct("started_at", "run_id", "ord")
    return keyed.select(
        "email_key",
        order.alias("first_order"),
        F.col("run_id").alias("first_run_id"),
        order.alias("last_order"),
        F.col("run_id").alias("last_run_id"),
        *MASTER_VALUES,
    )


def upsert_contact_master(
    contacts: DataFrame, stage_runs: DataFrame, master_path: str
) -> DataFrame:
    """Merge cleaned contacts into the persistent master table at ``master_path``.

    The master keeps, per email key, the order of its first and last applied
    contact, so merging is one aggregation over the newest master version and
    the new rows: the earliest first, the latest last. Applying a run again
    yields the same rows. Each merge writes a new version folder
    (``v=<version>``) and deletes nothing; readers take the newest version.
    Returns the merged master.
    """
    spark = contacts.sparkSession
    incoming = _master_rows(contacts, stage_runs)
    current = read_contact_master(spark, master_path)
    rows = incoming if current is None else incoming.unionByName(current)
    merged = rows.groupBy("email_key").agg(
        F.min_by(F.struct("first_order", "first_run_id"), "first_order").alias("_first"),
        F.max_by(F.struct("last_order", "last_run_id", *MASTER_VALUES), "last_order").alias("_last"),
    ).select("email_key", "_first.*", "_last.*")
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(f"{master_path.rstrip('/')}/v={version}")
    return read_contact_master(spark, master_path)


def read_contact_master(spark: SparkSession, master_path: str) -> DataFrame | None:
    """The newest version of a master table, or ``None`` when none was written yet."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(master_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    versions = sorted(
        st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith("v=")
    )
    if not versions:
        return None
    return spark.read.parquet(f"{master_path.rstrip('/')}/{versions[-1]}")


def master_view(master: DataFrame) -> DataFrame:
    """The master table's public columns."""
    return master.select("email_key", "first_run_id", "last_run_id", *MASTER_VALUES)


def contact_master_changes(contacts: DataFrame, stage_runs: DataFrame) -> DataFrame:
    """The master table's change log: each applied run that changed an email key's values.

    Runs apply as in ``merge_contact_master``, and a run sets a key's values to
    those of its last contact with that key. The first run is an ``insert``;
    a later one is an ``update`` if any value differs from the one before it,
    null counting as ``""``. ``change_no`` numbers a key's changes from 1.
    """
    values = F.struct(*[T.nz(c).alias(c) for c in MASTER_VALUES])
    rows = _master_rows(contacts, stage_runs).select("email_key", "last_order", values.alias("now"))
    # one row per key and run remains before anything is sorted
    applied = rows.groupBy("email_key", "last_order.started_at", "last_order.run_id").agg(F.max_by("now", "last_order.ord").alias("now"))
    order = Window.partitionBy("email_key").orderBy("started_at", "run_id")
    before = F.lag("now").over(order)
    kind = F.when(F.row_number().over(order) == 1, "insert").when(before != F.col("now"), "update")
    changed = applied.withColumn("kind", kind).where("kind is not null")
    number = F.row_number().over(order).cast("bigint")
    return changed.select("email_key", number.alias("change_no"), "run_id", "kind", "now.*")


# Jobs over a folder of tables -------------------------------------------------


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "enriched_contacts")


def require_email_job(spark: SparkSession, root: str) -> DataFrame:
    return require_email(_enriched(spark, root)).select("run_id", "ord", "email")


def exclude_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return exclude_titles(_enriched(spark, root)).select("run_id", "ord", "title")


def dedupe_emails_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_emails(_enriched(spark, root).select("run_id", "ord", "email"), ["email"])


def to_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    return to_contacts(_enriched(spark, root))


def clean_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean lists as a stage table and return it."""
    return tables.stage_table(clean_contacts(_enriched(spark, root)), "clean")


def stage_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_funnel(_enriched(spark, root))


def cap_per_company_job(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return cap_per_company(_enriched(spark, root), n)


def suppress_known_job(spark: SparkSession, root: str) -> DataFrame:
    kept = suppress_known(
        clean_contacts(_enriched(spark, root)), tables.load(spark, root, "export_history")
    )
    return kept.select(
        "run_id", "ord", "first_name", "last_name", "email", "title", "company_name", "event_name"
    )


def contact_master_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_master_changes(
        clean_contacts(_enriched(spark, root)), tables.load(spark, root, "stage_runs")
    )


def merge_contact_master_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the clean lists of all runs into a new persistent master table and return its rows."""
    master = upsert_contact_master(
        clean_contacts(_enriched(spark, root)), tables.load(spark, root, "stage_runs"), tables.scratch_dir(spark, "contact-master")
    )
    return master_view(master).na.fill("", list(MASTER_VALUES))


# DuckDB SQL stating what each job returns, compared with the job in tests ----

_CONTACT_VALUES = ", ".join(f"{Q.nz(c)} AS {c}" for c in CONTACT_COLUMNS)

ROWS_WITH_EMAIL_SQL = f"""
SELECT run_id, ord, email FROM enriched_contacts WHERE NOT {Q.blank('email')}
"""

ROWS_WITHOUT_HOST_TITLES_SQL = f"""
SELECT run_id, ord, title FROM enriched_contacts WHERE NOT {Q.title_excluded('title')}
"""

FIRST_ROW_PER_EMAIL_SQL = """
SELECT run_id, ord, email FROM enriched_contacts
QUALIFY row_number() OVER (PARTITION BY run_id, email ORDER BY ord) = 1
"""

CONTACT_PROJECTION_SQL = f"""
SELECT run_id, ord, {_CONTACT_VALUES} FROM enriched_contacts
"""

_KEPT = f"""(SELECT * FROM enriched_contacts
  WHERE NOT {Q.blank('email')} AND NOT {Q.title_excluded('title')})"""

_DEDUPED = f"""(SELECT * FROM {_KEPT}
  QUALIFY row_number() OVER (PARTITION BY run_id, email ORDER BY ord) = 1)"""

_CLEAN = f"""(SELECT * FROM {_DEDUPED}
  QUALIFY row_number() OVER (PARTITION BY run_id, event_name ORDER BY ord) <= 200)"""

EXPORT_CONTACTS_SQL = f"""
SELECT run_id, ord, {_CONTACT_VALUES} FROM {_CLEAN}
"""

CLEANING_FUNNEL_SQL = f"""
WITH runs AS (SELECT run_id, count(*) AS n0 FROM enriched_contacts GROUP BY run_id),
n1 AS (SELECT run_id, count(*) AS n FROM enriched_contacts WHERE NOT {Q.blank('email')} GROUP BY run_id),
n2 AS (SELECT run_id, count(*) AS n FROM {_KEPT} GROUP BY run_id),
n3 AS (SELECT run_id, count(*) AS n FROM {_DEDUPED} GROUP BY run_id),
n4 AS (SELECT run_id, count(*) AS n FROM {_CLEAN} GROUP BY run_id),
c AS (
  SELECT runs.run_id, n0, coalesce(n1.n, 0) AS n1, coalesce(n2.n, 0) AS n2,
    coalesce(n3.n, 0) AS n3, coalesce(n4.n, 0) AS n4
  FROM runs LEFT JOIN n1 USING (run_id) LEFT JOIN n2 USING (run_id)
    LEFT JOIN n3 USING (run_id) LEFT JOIN n4 USING (run_id))
SELECT run_id, 'require_email' AS step, 1 AS step_no, n0 AS rows_in, n1 AS rows_out FROM c
UNION ALL SELECT run_id, 'exclude_titles', 2, n1, n2 FROM c
UNION ALL SELECT run_id, 'dedupe_emails', 3, n2, n3 FROM c
UNION ALL SELECT run_id, 'cap_per_event', 4, n3, n4 FROM c
"""

FIRST_3_PER_COMPANY_SQL = f"""
SELECT run_id, ord, company_name FROM enriched_contacts
QUALIFY {Q.norm('company_name')} = ''
  OR row_number() OVER (PARTITION BY run_id, {Q.norm('company_name')} ORDER BY ord) <= 3
"""

UNEXPORTED_CONTACTS_SQL = f"""
SELECT run_id, ord, {Q.nz('first_name')}, {Q.nz('last_name')}, {Q.nz('email')},
  {Q.nz('title')}, {Q.nz('company_name')}, {Q.nz('event_name')}
FROM {_CLEAN} c
WHERE lower({Q.strip('c.email')}) NOT IN (
  SELECT lower({Q.strip('email')}) FROM export_history WHERE NOT {Q.blank('email')})
"""

CONTACT_MASTER_SQL = f"""
WITH c AS (
  SELECT e.*, r.started_at, lower({Q.strip('e.email')}) AS email_key
  FROM {_CLEAN} e LEFT JOIN stage_runs r USING (run_id)),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY email_key ORDER BY started_at DESC, run_id DESC, ord DESC) AS last_rank,
    first_value(run_id) OVER (PARTITION BY email_key ORDER BY started_at, run_id, ord) AS first_run_id
  FROM c)
SELECT email_key, first_run_id, run_id AS last_run_id, {Q.nz('first_name')}, {Q.nz('last_name')},
  {Q.nz('title')}, {Q.nz('company_name')}, {Q.nz('event_name')}
FROM o WHERE last_rank = 1
"""

CONTACT_CHANGE_LOG_SQL = f"""
WITH c AS (
  SELECT lower({Q.strip('e.email')}) AS email_key, run_id, started_at, ord,
    [{Q.nz('first_name')}, {Q.nz('last_name')}, {Q.nz('title')}, {Q.nz('company_name')}, {Q.nz('event_name')}] AS now
  FROM {_CLEAN} e LEFT JOIN stage_runs r USING (run_id)),
a AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY email_key, run_id ORDER BY ord DESC) = 1),
l AS (
  SELECT *, lag(now) OVER (PARTITION BY email_key ORDER BY started_at NULLS FIRST, run_id) AS before FROM a)
SELECT email_key, row_number() OVER (PARTITION BY email_key ORDER BY started_at NULLS FIRST, run_id), run_id,
  CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END, now[1], now[2], now[3], now[4], now[5]
FROM l WHERE before IS NULL OR before <> now
"""


def _first_3_per_company_job(spark: SparkSession, root: str) -> DataFrame:
    return cap_per_company_job(spark, root, 3)


SQL_CASES = [
    (require_email_job, ROWS_WITH_EMAIL_SQL),
    (exclude_titles_job, ROWS_WITHOUT_HOST_TITLES_SQL),
    (dedupe_emails_job, FIRST_ROW_PER_EMAIL_SQL),
    (to_contacts_job, CONTACT_PROJECTION_SQL),
    (clean_contacts_job, EXPORT_CONTACTS_SQL),
    (stage_funnel_job, CLEANING_FUNNEL_SQL),
    (_first_3_per_company_job, FIRST_3_PER_COMPANY_SQL),
    (suppress_known_job, UNEXPORTED_CONTACTS_SQL),
    (merge_contact_master_job, CONTACT_MASTER_SQL),
    (contact_master_changes_job, CONTACT_CHANGE_LOG_SQL),
]
