"""Matching staged speakers to the people directory, and enriching them.

A speaker matches directory people with the same normalised full name and, when
the speaker names a company, the same normalised organisation name; the
smallest ``person_id`` wins. The directory is first reduced to one row per
match key, so each speaker meets at most one directory row in an equi-join and
common names cannot fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import sqltext as Q
from contactflow.functions import text as T
from contactflow.operators.keep import distinct_rows
from contactflow.schemas import DIRECTORY_CONTACT_COLUMNS, EVENT_CONTEXT_COLUMNS


def name_key(first: str, last: str) -> F.Column:
    return T.norm(F.concat(T.nz(first), F.lit(" "), T.nz(last)))


def directory_keys(directory: DataFrame) -> DataFrame:
    """Directory people with their name and organisation match keys."""
    return directory.select(
        "person_id",
        name_key("first_name", "last_name").alias("name_key"),
        T.norm(F.col("organization.name")).alias("org_key"),
    )


def match_people(
    speaker_rows: DataFrame, directory: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """At most one directory person per distinct speaker row.

    Returns ``run_id, ord, person_id, match_level, n_candidates`` for matched
    rows only, plus the speaker columns named in ``carry``. ``match_level`` is
    ``name_company`` when the speaker's company had to match too, else
    ``name``. Carrying columns through the match saves a join back to the
    speaker rows.
    """
    extra = [c for c in carry if c not in ("run_id", "ord")]
    speakers = distinct_rows(
        speaker_rows.select(
            "run_id",
            "ord",
            *dict.fromkeys(["speaker_first_name", "speaker_last_name", "company_name", *extra]),
        )
    ).select(
        "run_id",
        "ord",
        name_key("speaker_first_name", "speaker_last_name").alias("name_key"),
        T.norm("company_name").alias("org_key"),
        *extra,
    ).filter(F.col("name_key") != "")

    keys = directory_keys(directory).filter(F.col("name_key") != "")
    by_name = keys.groupBy("name_key").agg(
        F.min("person_id").alias("person_id"), F.count(F.lit(1)).alias("n_candidates")
    )
    by_name_org = keys.filter(F.col("org_key") != "").groupBy("name_key", "org_key").agg(
        F.min("person_id").alias("person_id"), F.count(F.lit(1)).alias("n_candidates")
    )

    with_company = speakers.filter(F.col("org_key") != "").join(by_name_org, ["name_key", "org_key"])
    name_only = speakers.filter(F.col("org_key") == "").join(by_name, "name_key")
    cols = ["run_id", "ord", "person_id", "match_level", "n_candidates", *extra]
    return with_company.withColumn("match_level", F.lit("name_company")).select(*cols).unionByName(
        name_only.withColumn("match_level", F.lit("name")).select(*cols)
    )


def flatten_directory(directory: DataFrame) -> DataFrame:
    """Directory records as flat contact fields.

    The email falls back to the first personal email, whose status is then the
    record's status or ``personal``. Company and domain come from the nested
    organisation. Null text becomes ``""``; nothing is trimmed or recased.
    """
    personal = F.coalesce(F.col("personal_emails"), F.array().cast("array<string>"))
    take_personal = T.is_blank("email") & (F.size(personal) > 0)
    email = F.when(~T.is_blank("email"), F.col("email")).otherwise(
        F.coalesce(F.get(personal, 0), F.lit(""))
    )
    status = F.when(take_personal & T.is_blank("email_status"), F.lit("personal")).otherwise(
        T.nz("email_status")
    )
    return directory.select(
        "person_id",
        T.nz("first_name").alias("first_name"),
        T.nz("last_name").alias("last_name"),
        T.nz(email).alias("email"),
        status.alias("email_status"),
        T.nz("title").alias("title"),
        T.nz(F.col("organization.name")).alias("company_name"),
        T.nz(F.col("organization.primary_domain")).alias("company_website"),
        T.nz("linkedin_url").alias("person_linkedin_url"),
        T.nz("city").alias("city"),
        T.nz("state").alias("state"),
    )


def _matched_rows(speaker_rows: DataFrame, directory: DataFrame) -> DataFrame:
    return match_people(speaker_rows, directory, carry=("company_name", *EVENT_CONTEXT_COLUMNS))


def _last_of(matched: DataFrame) -> DataFrame:
    last = F.max_by(
        F.struct(
            "ord",
            *[T.nz(c).alias(c) for c in EVENT_CONTEXT_COLUMNS],
            T.nz("company_name").alias("company_name"),
        ),
        "ord",
    )
    per_person = matched.groupBy("run_id", "person_id").agg(
        last.alias("_last"), F.count(F.lit(1)).alias("n_rows")
    )
    return per_person.select("run_id", "person_id", "_last.*", "n_rows")


def last_context(speaker_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Per run and matched person, the highest-``ord`` matched row's context.

    When several rows of a run match one person, that last row supplies the
    event context (and the fallback company) for all of them.
    """
    return _last_of(_matched_rows(speaker_rows, directory))


def enrich_matches(speaker_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Matched speakers with directory values and their own event context."""
    matched = _matched_rows(speaker_rows, directory).withColumnRenamed("company_name", "_speaker_company")
    flat = flatten_directory(directory).withColumn("_dir_org", F.col("company_name")).drop("company_name")
    joined = matched.join(flat, "person_id")
    company = F.when(T.is_blank("_dir_org"), T.nz("_speaker_company")).otherwise(F.col("_dir_org"))
    return joined.select(
        "run_id",
        "ord",
        "person_id",
        "email",
        "email_status",
        company.alias("company_name"),
        "company_website",
        T.nz("event_name").alias("event_name"),
        T.nz("talk_title").alias("talk_title"),
    )


def enrich_speakers(speaker_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Staged speaker runs to enriched contacts.

    One row per matched speaker row. Directory values replace scraped ones;
    the event context and fallback company come from the run's last row
    matched to the same person. The context is a window over (run, person):
    one exchange and no self-join, and a window group holds one person's
    rows within one run, which stays small however large the run is.
    """
    matched = _matched_rows(speaker_rows, directory)
    last = F.max_by(
        F.struct(
            *[T.nz(c).alias(c) for c in EVENT_CONTEXT_COLUMNS],
            T.nz("company_name").alias("_fallback_company"),
        ),
        "ord",
    ).over(Window.partitionBy("run_id", "person_id"))
    rows = matched.select("run_id", "ord", "person_id", last.alias("_ctx"))
    flat = flatten_directory(directory).withColumnRenamed("company_name", "_dir_org")
    joined = rows.join(flat, "person_id")
    company = F.when(T.is_blank("_dir_org"), F.col("_ctx._fallback_company")).otherwise(F.col("_dir_org"))
    out = [c if c != "company_name" else company.alias("company_name") for c in DIRECTORY_CONTACT_COLUMNS]
    return joined.select(
        "run_id", "ord", "person_id", *out, *[F.col(f"_ctx.{c}").alias(c) for c in EVENT_CONTEXT_COLUMNS]
    )


def company_domains(org_domains: DataFrame) -> DataFrame:
    """One ``domain`` per normalised company name (``_key``): that of the smallest ``org_id`` with one."""
    return (
        org_domains.filter(~T.is_blank("primary_domain"))
        .select(T.norm("name").alias("_key"), "org_id", "primary_domain")
        .filter(F.col("_key") != "")
        .groupBy("_key")
        .agg(F.min_by("primary_domain", "org_id").alias("domain"))
    )


def resolve_domains(speaker_rows: DataFrame, org_domains: DataFrame) -> DataFrame:
    """Company domain per distinct speaker row, ``""`` on a miss.

    Rows without a company keep out of the join, as they would all share one key.
    """
    speakers = distinct_rows(speaker_rows.select("run_id", "ord", "company_name")).withColumn("_key", T.norm("company_name"))
    named = speakers.filter(F.col("_key") != "").join(company_domains(org_domains), "_key", "left")
    blank = speakers.filter(F.col("_key") == "").withColumn("domain", F.lit(""))
    return named.unionByName(blank, allowMissingColumns=True).select("run_id", "ord", T.nz("domain").alias("domain"))


PROFILE_ID = r"(?iU)linkedin\.com/in/([^/?#\s]*)"


def verify_matches(speaker_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Each speaker's name match checked against the speaker's own profile link.

    ``verdict`` is ``confirmed`` if the matched person has the speaker's
    profile, ``namesake`` if someone else has it, and ``missed`` if the name
    matched nobody. Speakers whose profile the directory does not hold are left out.
    """
    profile = lambda link: F.lower(F.regexp_extract(T.nz(link), PROFILE_ID, 1))
    speakers = distinct_rows(speaker_rows.select("run_id", "ord", profile("speaker_linkedin").alias("profile"))).where("profile != ''")
    people = directory.select("person_id", profile("linkedin_url").alias("profile")).where("profile != ''")
    owners = people.groupBy("profile").agg(F.min("person_id").alias("first_id"))
    held = people.select(F.col("person_id").alias("name_person_id"), F.col("profile").alias("own"))
    matched = match_people(speaker_rows, directory).select("run_id", "ord", F.col("person_id").alias("name_person_id"))
    found = speakers.join(owners, "profile").join(matched.join(held, "name_person_id", "left"), ["run_id", "ord"], "left")
    link_id = F.when(F.col("own") == F.col("profile"), F.col("name_person_id")).otherwise(F.col("first_id"))
    name_id = F.col("name_person_id")
    verdict = F.when(name_id.isNull(), "missed").when(name_id == link_id, "confirmed").otherwise("namesake")
    return found.select("run_id", "ord", "name_person_id", link_id.alias("link_person_id"), verdict.alias("verdict"))


def ambiguous_directory_names(directory: DataFrame) -> DataFrame:
    """Full-name keys held by two or more directory people."""
    keys = directory_keys(directory)
    return (
        keys.groupBy("name_key")
        .agg(
            F.count_distinct("person_id").alias("n_ids"),
            F.min("person_id").alias("min_id"),
            F.count_distinct(F.when(F.col("org_key") != "", F.col("org_key"))).alias("n_companies"),
        )
        .filter(F.col("n_ids") >= 2)
    )


def match_rate_by_event(speaker_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Share of each event's speaker rows that match a directory person.

    Speakers and matches are counted per event separately (both partial
    aggregations, so the hot event costs one row per partition) and the two
    small per-event tables are joined; no row-level join is needed.
    """
    speakers = (
        distinct_rows(speaker_rows.select("run_id", "ord", "event_name"))
        .filter(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("n_speakers"))
    )
    matched = (
        match_people(speaker_rows, directory, carry=("event_name",))
        .filter(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("n_matched"),
            F.count(F.when(F.col("n_candidates") > 1, 1)).alias("n_ambiguous"),
        )
    )
    joined = speakers.join(matched, "event_name", "left").fillna(0, ["n_matched", "n_ambiguous"])
    return joined.select(
        "event_name",
        "n_speakers",
        "n_matched",
        "n_ambiguous",
        (F.col("n_matched") / F.col("n_speakers")).alias("match_rate"),
    )


# Jobs over a folder of tables -------------------------------------------------


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.load(spark, root, "speaker_rows"), tables.load(spark, root, "directory_people")


def match_people_job(spark: SparkSession, root: str) -> DataFrame:
    return match_people(*_inputs(spark, root))


def flatten_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_directory(tables.load(spark, root, "directory_people"))


def last_context_job(spark: SparkSession, root: str) -> DataFrame:
    return last_context(*_inputs(spark, root)).select(
        "run_id", "person_id", "ord", *EVENT_CONTEXT_COLUMNS, "n_rows"
    )


def enrich_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_matches(*_inputs(spark, root))


def enrich_speakers_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched runs as a stage table and return it."""
    return tables.stage_table(enrich_speakers(*_inputs(spark, root)), "enriched")


def resolve_domains_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_domains(
        tables.load(spark, root, "speaker_rows"), tables.load(spark, root, "org_domains")
    )


def verify_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return verify_matches(*_inputs(spark, root))


def ambiguous_directory_names_job(spark: SparkSession, root: str) -> DataFrame:
    return ambiguous_directory_names(tables.load(spark, root, "directory_people"))


def match_rate_by_event_job(spark: SparkSession, root: str) -> DataFrame:
    return match_rate_by_event(*_inputs(spark, root))


# DuckDB SQL stating what each job returns, compared with the job in tests ----

_SPEAKER_KEYS = f"""(
  SELECT run_id, ord, event_name, event_date, event_location, talk_title, company_name,
    {Q.norm(Q.full_name('speaker_first_name', 'speaker_last_name'))} AS name_key,
    {Q.norm('company_name')} AS org_key
  FROM {Q.DISTINCT_SPEAKERS})"""

_DIRECTORY_KEYS = f"""(
  SELECT person_id, {Q.norm(Q.full_name('first_name', 'last_name'))} AS name_key,
    {Q.norm('organization.name')} AS org_key
  FROM directory_people)"""

_MATCHES = f"""(
  SELECT s.run_id, s.ord, min(d.person_id) AS person_id,
    CASE WHEN s.org_key <> '' THEN 'name_company' ELSE 'name' END AS match_level,
    count(*) AS n_candidates
  FROM {_SPEAKER_KEYS} s JOIN {_DIRECTORY_KEYS} d
    ON s.name_key = d.name_key AND (s.org_key = '' OR s.org_key = d.org_key)
  WHERE s.name_key <> ''
  GROUP BY s.run_id, s.ord, s.org_key)"""

_FLAT = f"""(
  SELECT person_id, {Q.nz('first_name')} AS first_name, {Q.nz('last_name')} AS last_name,
    CASE WHEN NOT {Q.blank('email')} THEN email ELSE coalesce(personal_emails[1], '') END AS email,
    CASE WHEN {Q.blank('email')} AND len(coalesce(personal_emails, [])) > 0
      AND {Q.blank('email_status')} THEN 'personal' ELSE {Q.nz('email_status')} END AS email_status,
    {Q.nz('title')} AS title, {Q.nz('organization.name')} AS company_name,
    {Q.nz('organization.primary_domain')} AS company_website,
    {Q.nz('linkedin_url')} AS person_linkedin_url, {Q.nz('city')} AS city, {Q.nz('state')} AS state
  FROM directory_people)"""

SPEAKER_DIRECTORY_MATCHES_SQL = f"""
SELECT run_id, ord, person_id, match_level, n_candidates FROM {_MATCHES}
"""

FLAT_DIRECTORY_SQL = f"SELECT * FROM {_FLAT}"

_LAST = f"""(
  SELECT m.run_id, m.person_id, s.ord, {Q.nz('s.event_name')} AS event_name,
    {Q.nz('s.event_date')} AS event_date, {Q.nz('s.event_location')} AS event_location,
    {Q.nz('s.talk_title')} AS talk_title, {Q.nz('s.company_name')} AS company_name,
    count(*) OVER (PARTITION BY m.run_id, m.person_id) AS n_rows
  FROM {_MATCHES} m JOIN {_SPEAKER_KEYS} s USING (run_id, ord)
  QUALIFY row_number() OVER (PARTITION BY m.run_id, m.person_id ORDER BY s.ord DESC) = 1)"""

LAST_MATCHED_CONTEXT_SQL = f"""
SELECT run_id, person_id, ord, event_name, event_date, event_location, talk_title, n_rows
FROM {_LAST}
"""

MATCHED_DIRECTORY_VALUES_SQL = f"""
SELECT m.run_id, m.ord, m.person_id, f.email, f.email_status,
  CASE WHEN {Q.blank('f.company_name')} THEN {Q.nz('s.company_name')} ELSE f.company_name END,
  f.company_website, {Q.nz('s.event_name')}, {Q.nz('s.talk_title')}
FROM {_MATCHES} m JOIN {_SPEAKER_KEYS} s USING (run_id, ord) JOIN {_FLAT} f USING (person_id)
"""

ENRICHED_SPEAKERS_SQL = f"""
SELECT m.run_id, m.ord, m.person_id, f.first_name, f.last_name, f.email, f.email_status, f.title,
  CASE WHEN {Q.blank('f.company_name')} THEN l.company_name ELSE f.company_name END,
  f.company_website, f.person_linkedin_url, f.city, f.state,
  l.event_name, l.event_date, l.event_location, l.talk_title
FROM {_MATCHES} m JOIN {_LAST} l USING (run_id, person_id) JOIN {_FLAT} f USING (person_id)
"""

COMPANY_DOMAINS_SQL = f"""
WITH o AS (
  SELECT {Q.norm('name')} AS k, arg_min(primary_domain, org_id) AS domain
  FROM org_domains WHERE NOT {Q.blank('primary_domain')} AND {Q.norm('name')} <> ''
  GROUP BY 1)
SELECT s.run_id, s.ord, CASE WHEN s.org_key = '' THEN '' ELSE coalesce(o.domain, '') END
FROM {_SPEAKER_KEYS} s LEFT JOIN o ON s.org_key = o.k
"""

SHARED_DIRECTORY_NAMES_SQL = f"""
SELECT name_key, count(DISTINCT person_id), min(person_id),
  count(DISTINCT CASE WHEN org_key <> '' THEN org_key END)
FROM {_DIRECTORY_KEYS} GROUP BY name_key HAVING count(DISTINCT person_id) >= 2
"""

MATCH_RATE_SQL = f"""
SELECT s.event_name, count(*) AS n_speakers, count(m.person_id) AS n_matched,
  count(CASE WHEN m.n_candidates > 1 THEN 1 END) AS n_ambiguous,
  count(m.person_id) / count(*) AS match_rate
FROM {_SPEAKER_KEYS} s LEFT JOIN {_MATCHES} m USING (run_id, ord)
WHERE s.event_name IS NOT NULL GROUP BY s.event_name
"""

PROFILE_CHECKS_SQL = f"""
WITH p AS (
  SELECT person_id, lower(regexp_extract({Q.nz('linkedin_url')}, '(?i)linkedin\\.com/in/([^/?#\\s]*)', 1)) AS profile FROM directory_people),
s AS (
  SELECT run_id, ord, lower(regexp_extract({Q.nz('speaker_linkedin')}, '(?i)linkedin\\.com/in/([^/?#\\s]*)', 1)) AS profile
  FROM {Q.DISTINCT_SPEAKERS}),
l AS (
  SELECT s.run_id, s.ord, m.person_id AS by_name,
    coalesce(min(CASE WHEN p.person_id = m.person_id THEN p.person_id END), min(p.person_id)) AS by_link
  FROM s JOIN p USING (profile) LEFT JOIN {_MATCHES} m ON m.run_id = s.run_id AND m.ord = s.ord
  WHERE profile <> '' GROUP BY ALL)
SELECT *, CASE WHEN by_name IS NULL THEN 'missed' WHEN by_name = by_link THEN 'confirmed' ELSE 'namesake' END FROM l
"""

SQL_CASES = [
    (match_people_job, SPEAKER_DIRECTORY_MATCHES_SQL),
    (flatten_directory_job, FLAT_DIRECTORY_SQL),
    (last_context_job, LAST_MATCHED_CONTEXT_SQL),
    (enrich_matches_job, MATCHED_DIRECTORY_VALUES_SQL),
    (enrich_speakers_job, ENRICHED_SPEAKERS_SQL),
    (resolve_domains_job, COMPANY_DOMAINS_SQL),
    (ambiguous_directory_names_job, SHARED_DIRECTORY_NAMES_SQL),
    (match_rate_by_event_job, MATCH_RATE_SQL),
    (verify_matches_job, PROFILE_CHECKS_SQL),
]
