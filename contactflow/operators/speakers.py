"""Operators over staged speaker lists (``speaker_rows``).

A staged speaker list is a run of rows ordered by ``ord``. Rows repeating
``(run_id, ord)`` are copies of one row loaded twice and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import sqltext as Q
from contactflow.functions import text as T
from contactflow.operators.keep import cap_first_n, distinct_rows, keep_first, nulls_to_empty
from contactflow.schemas import SPEAKER_COLUMNS


def read_stage(speaker_rows: DataFrame) -> DataFrame:
    """Staged speaker runs in one fixed 14-column schema, copies folded.

    Columns an older header lacks (``category``, ``source_url``) and any null
    text become ``""``; values are otherwise unchanged.
    """
    rows = distinct_rows(speaker_rows.select("run_id", "ord", *SPEAKER_COLUMNS))
    return nulls_to_empty(rows, SPEAKER_COLUMNS)


def dedupe_page(speaker_rows: DataFrame) -> DataFrame:
    """First row per lowercased full name within each source page of a run."""
    name = F.lower(T.strip(F.concat(T.nz("speaker_first_name"), F.lit(" "), T.nz("speaker_last_name"))))
    return keep_first(
        speaker_rows, ["run_id", T.nz("source_url"), name], ["run_id", "ord"], ["source_url"]
    )


def _person_company_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_f": F.lower(T.strip("speaker_first_name")),
            "_l": F.lower(T.strip("speaker_last_name")),
            "_c": F.lower(T.strip("company_name")),
        }
    )


def dedupe_event(speaker_rows: DataFrame) -> DataFrame:
    """First row per (first, last, company) within each event of a run.

    The key parts are lowercased and stripped; rows whose three parts are all
    empty drop.
    """
    keyed = _person_company_key(speaker_rows).filter(
        (F.col("_f") != "") | (F.col("_l") != "") | (F.col("_c") != "")
    )
    return keep_first(
        keyed, ["run_id", "event_name", "_f", "_l", "_c"], ["run_id", "ord"], ["event_name"]
    )


def dedupe_speakers(speaker_rows: DataFrame) -> DataFrame:
    """First row per exact (first, last, company) across all events of a run."""
    return keep_first(
        speaker_rows,
        ["run_id", T.nz("speaker_first_name"), T.nz("speaker_last_name"), T.nz("company_name")],
        ["run_id", "ord"],
        ["event_name"],
    )


def cap_per_event(speaker_rows: DataFrame, n: int = 200) -> DataFrame:
    """First ``n`` rows of each event within each run; ``n <= 0`` keeps all."""
    return cap_first_n(
        speaker_rows.select("run_id", "ord", "event_name"),
        ["run_id", "event_name"],
        n,
        copy_key=["run_id", "ord"],
    )


def require_company(speaker_rows: DataFrame) -> DataFrame:
    """Rows whose company, stripped of Unicode whitespace, is non-empty."""
    return distinct_rows(
        speaker_rows.select("run_id", "ord", "company_name").filter(~T.is_blank("company_name"))
    )


def require_name(speaker_rows: DataFrame) -> DataFrame:
    """Rows with a non-empty first or last name (spaces count as a name)."""
    return distinct_rows(
        speaker_rows.select("run_id", "ord", "speaker_first_name", "speaker_last_name").filter(
            (T.nz("speaker_first_name") != "") | (T.nz("speaker_last_name") != "")
        )
    )


def full_name(df: DataFrame) -> F.Column:
    return T.strip(F.concat(T.nz("speaker_first_name"), F.lit(" "), T.nz("speaker_last_name")))


def valid_names(speaker_rows: DataFrame) -> DataFrame:
    """Flag full names that pass the six plausibility rules."""
    rows = distinct_rows(speaker_rows.select("run_id", "ord", "speaker_first_name", "speaker_last_name"))
    name = full_name(rows)
    return rows.select("run_id", "ord", name.alias("name"), T.valid_name(name).alias("valid"))


def filter_industries(
    speaker_rows: DataFrame, terms: Sequence[str] = T.DEFAULT_INDUSTRIES
) -> DataFrame:
    """Rows whose lowercased company and title mention a listed term.

    An empty term list keeps every row.
    """
    rows = distinct_rows(speaker_rows.select("run_id", "ord", "company_name", "speaker_title"))
    terms = [t.lower() for t in terms]
    if not terms:
        return rows
    text = F.concat(F.lower(T.nz("company_name")), F.lit(" "), F.lower(T.nz("speaker_title")))
    return rows.filter(F.exists(F.array(*[F.lit(t) for t in terms]), lambda t: F.contains(text, t)))


def split_names(speaker_rows: DataFrame) -> DataFrame:
    """First word and rest of the full name, spacing kept and collapsed."""
    rows = distinct_rows(speaker_rows.select("run_id", "ord", "speaker_first_name", "speaker_last_name"))
    name = full_name(rows)
    return rows.select(
        "run_id",
        "ord",
        T.first_word(name).alias("first"),
        T.rest_kept(name).alias("rest_kept"),
        T.rest_collapsed(name).alias("rest_collapsed"),
    )


def parse_roles(speaker_rows: DataFrame) -> DataFrame:
    """Title and company from the stand-in lines (title, then company)."""
    rows = distinct_rows(speaker_rows.select("run_id", "ord", "speaker_title", "company_name"))
    lines = F.filter(F.array("speaker_title", "company_name"), lambda x: x.isNotNull())
    roles = T.parse_roles(lines)
    return rows.select("run_id", "ord", roles["title"].alias("title"), roles["company"].alias("company"))


def guess_websites(speaker_rows: DataFrame) -> DataFrame:
    """Company website guessed from the company name."""
    rows = distinct_rows(speaker_rows.select("run_id", "ord", "company_name"))
    return rows.select("run_id", "ord", T.guess_website("company_name").alias("website"))


def normalize_text(speaker_rows: DataFrame) -> DataFrame:
    """Stripped, collapsed and key forms of company names."""
    rows = distinct_rows(speaker_rows.select("run_id", "ord", "company_name"))
    return rows.select(
        "run_id",
        "ord",
        T.strip("company_name").alias("stripped"),
        T.collapse("company_name").alias("collapsed"),
        T.norm("company_name").alias("norm"),
    )


def validate_speaker_rows(speaker_rows: DataFrame, max_len: int = 500) -> DataFrame:
    """Valid flag and first failing reason per distinct row.

    Reasons in order: ``no_event`` (blank event name), ``no_name`` (blank first
    and last name), ``long_value`` (a text column over ``max_len`` characters).
    """
    rows = distinct_rows(speaker_rows)
    too_long = F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in SPEAKER_COLUMNS]) > max_len
    reason = (
        F.when(T.is_blank("event_name"), F.lit("no_event"))
        .when(T.is_blank("speaker_first_name") & T.is_blank("speaker_last_name"), F.lit("no_name"))
        .when(too_long, F.lit("long_value"))
    )
    return rows.select("run_id", "ord", reason.isNull().alias("valid"), reason.alias("reason"))


def quarantined_rows(speaker_rows: DataFrame, max_len: int = 500) -> DataFrame:
    """The rows that fail validation, with all their columns and the reason."""
    checked = validate_speaker_rows(speaker_rows, max_len).filter(~F.col("valid"))
    return distinct_rows(speaker_rows).join(checked.drop("valid"), ["run_id", "ord"])


# Jobs over a folder of tables -------------------------------------------------


def _speakers(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "speaker_rows")


def read_stage_job(spark: SparkSession, root: str) -> DataFrame:
    return read_stage(_speakers(spark, root))


def dedupe_page_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_page(_speakers(spark, root))


def dedupe_event_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_event(_speakers(spark, root))


def dedupe_speakers_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_speakers(_speakers(spark, root))


def cap_per_event_job(spark: SparkSession, root: str) -> DataFrame:
    return cap_per_event(_speakers(spark, root), 200)


def require_company_job(spark: SparkSession, root: str) -> DataFrame:
    return require_company(_speakers(spark, root))


def require_name_job(spark: SparkSession, root: str) -> DataFrame:
    return require_name(_speakers(spark, root))


def valid_names_job(spark: SparkSession, root: str) -> DataFrame:
    return valid_names(_speakers(spark, root))


def filter_industries_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_industries(_speakers(spark, root))


def split_names_job(spark: SparkSession, root: str) -> DataFrame:
    return split_names(_speakers(spark, root))


def parse_roles_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_roles(_speakers(spark, root))


def guess_websites_job(spark: SparkSession, root: str) -> DataFrame:
    return guess_websites(_speakers(spark, root))


def normalize_text_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_text(_speakers(spark, root))


def quarantined_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_rows(_speakers(spark, root))


def validate_speaker_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantined rows as a table of their own; return every row's verdict."""
    tables.stage_table(quarantined_rows(_speakers(spark, root)), "quarantined-speakers")
    return validate_speaker_rows(_speakers(spark, root))


# DuckDB SQL stating what each job returns, compared with the job in tests ----

_S = Q.DISTINCT_SPEAKERS

FIRST_ROW_PER_PAGE_NAME_SQL = f"""
SELECT run_id, ord, source_url FROM {_S}
QUALIFY row_number() OVER (
  PARTITION BY run_id, {Q.nz('source_url')},
    lower({Q.strip(Q.full_name('speaker_first_name', 'speaker_last_name'))})
  ORDER BY ord) = 1
"""

FIRST_ROW_PER_EVENT_PERSON_SQL = f"""
WITH k AS (
  SELECT run_id, ord, event_name,
    lower({Q.strip('speaker_first_name')}) AS f,
    lower({Q.strip('speaker_last_name')}) AS l,
    lower({Q.strip('company_name')}) AS c
  FROM {_S})
SELECT run_id, ord, event_name FROM k
WHERE f <> '' OR l <> '' OR c <> ''
QUALIFY row_number() OVER (PARTITION BY run_id, event_name, f, l, c ORDER BY ord) = 1
"""

FIRST_ROW_PER_EXACT_PERSON_SQL = f"""
SELECT run_id, ord, event_name FROM {_S}
QUALIFY row_number() OVER (
  PARTITION BY run_id, {Q.nz('speaker_first_name')}, {Q.nz('speaker_last_name')}, {Q.nz('company_name')}
  ORDER BY ord) = 1
"""

FIRST_200_PER_EVENT_SQL = f"""
SELECT run_id, ord, event_name FROM {_S}
QUALIFY row_number() OVER (PARTITION BY run_id, event_name ORDER BY ord) <= 200
"""

ROWS_WITH_COMPANY_SQL = f"""
SELECT run_id, ord, company_name FROM {_S} WHERE NOT {Q.blank('company_name')}
"""

ROWS_WITH_NAME_SQL = f"""
SELECT run_id, ord, speaker_first_name, speaker_last_name FROM {_S}
WHERE {Q.nz('speaker_first_name')} <> '' OR {Q.nz('speaker_last_name')} <> ''
"""

ROWS_IN_INDUSTRIES_SQL = f"""
SELECT run_id, ord, company_name, speaker_title FROM {_S}
WHERE list_bool_or(list_transform(
  {[t for t in T.DEFAULT_INDUSTRIES]},
  lambda t: contains(lower({Q.nz('company_name')}) || ' ' || lower({Q.nz('speaker_title')}), t)))
"""

STAGE_ROWS_SQL = f"""
SELECT run_id, ord, {', '.join(f"{Q.nz(c)} AS {c}" for c in SPEAKER_COLUMNS)} FROM {_S}
"""

NAME_SPLITS_SQL = f"""
WITH n AS (
  SELECT run_id, ord, {Q.strip(Q.full_name('speaker_first_name', 'speaker_last_name'))} AS name
  FROM {_S}),
p AS (
  SELECT run_id, ord,
    regexp_extract(name, '^({Q.NOT_WS}*)', 1) AS first,
    regexp_extract(name, '(?s)^{Q.NOT_WS}*{Q.WS}+(.*)$', 1) AS rest_kept
  FROM n)
SELECT run_id, ord, first, rest_kept,
  regexp_replace(rest_kept, '{Q.WS}+', ' ', 'g') AS rest_collapsed
FROM p
"""

COMPANY_KEY_FORMS_SQL = f"""
SELECT run_id, ord, {Q.strip('company_name')} AS stripped,
  {Q.collapse('company_name')} AS collapsed, {Q.norm('company_name')} AS norm
FROM {_S}
"""

ROW_CHECKS_SQL = f"""
SELECT run_id, ord, reason IS NULL AS valid, reason FROM (
  SELECT run_id, ord, CASE
    WHEN {Q.blank('event_name')} THEN 'no_event'
    WHEN {Q.blank('speaker_first_name')} AND {Q.blank('speaker_last_name')} THEN 'no_name'
    WHEN greatest({', '.join(f"length({Q.nz(c)})" for c in SPEAKER_COLUMNS)}) > 500 THEN 'long_value'
  END AS reason
  FROM {_S})
"""

_NAME = Q.strip(Q.full_name("speaker_first_name", "speaker_last_name"))
_NOT_NAMES = ", ".join(f"'{p}'" for p in T.NOT_NAMES)

PLAUSIBLE_NAMES_SQL = f"""
WITH n AS (SELECT run_id, ord, {_NAME} AS name FROM {_S}),
w AS (SELECT *, string_split_regex(name, '{Q.WS}+') AS words FROM n)
SELECT run_id, ord, name,
  name <> '' AND len(words) BETWEEN 2 AND 6
  AND NOT regexp_matches(name, '[\\p{{Nd}}²³¹\\x{{2070}}-\\x{{2079}}\\x{{2080}}-\\x{{2089}}]')
  AND regexp_matches(name, '^\\p{{Lu}}')
  AND lower(name) NOT IN ({_NOT_NAMES})
  AND NOT coalesce(list_bool_or(list_transform(words,
    lambda x: length(x) > 4 AND upper(x) = x AND lower(x) <> x)), false)
  AND regexp_matches(words[1], '^[A-Za-zÀ-ÿ''\\-.]+$') AS valid
FROM w
"""

COMPANY_WEBSITES_SQL = f"""
WITH s AS (
  SELECT run_id, ord, regexp_replace(lower(regexp_replace({Q.nz('company_name')},
    '(?i)\\b(LLC|LP|Inc\\.?|Corp\\.?|Group|Capital|Partners|Management|Advisors?|Investments?|Fund|Asset|Holdings?)\\b',
    '', 'g')), '[^a-z0-9]', '', 'g') AS slug
  FROM {_S})
SELECT run_id, ord, CASE WHEN slug = '' THEN '' ELSE 'https://www.' || slug || '.com' END FROM s
"""
