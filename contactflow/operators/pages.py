"""People extraction from crawled web pages.

One ``mapInArrow`` pass parses each usable page once and returns raw facts
(text, links, speaker cards, agenda sessions, JSON-LD persons, table rows and
profile cards). Everything after that is Spark expressions over those arrays:
name validation, role parsing, the keep-first dedupe within a page, the
per-page positions and the choice of extractor tier. Pages are independent, so
the whole extraction is narrow (no shuffle) and scales with the partition
count; the per-page arrays are bounded by the page itself.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import text as T
from contactflow.functions.html import page_facts as dom_facts

_PERSON = "struct<name:string,title:string,company:string,linkedin:string>"
FACTS_SCHEMA = (
    "fetch_id bigint, url string, content string, dom_text string, links array<string>, "
    "cards array<struct<name:string,title:string,company:string,linkedin:string,pos:int>>, "
    "sessions array<struct<name:string,talk:string,linkedin:string>>, "
    f"jsonld array<{_PERSON}>, "
    "table_rows array<struct<name:string,title:string,company:string>>, "
    "profiles array<struct<name:string,lines:array<string>,linkedin:string>>, "
    "marked array<struct<name:string,lines:array<string>>>, "
    "inline array<struct<name:string,title:string,company:string>>, "
    "errors array<string>"
)

_ARROW_PERSON = pa.struct(
    [("name", pa.string()), ("title", pa.string()), ("company", pa.string()), ("linkedin", pa.string())]
)
_ARROW_FIELDS = [
    ("dom_text", pa.string()),
    ("links", pa.list_(pa.string())),
    ("cards", pa.list_(pa.struct([*_ARROW_PERSON, ("pos", pa.int32())]))),
    ("sessions", pa.list_(pa.struct([("name", pa.string()), ("talk", pa.string()), ("linkedin", pa.string())]))),
    ("jsonld", pa.list_(_ARROW_PERSON)),
    (
        "table_rows",
        pa.list_(pa.struct([("name", pa.string()), ("title", pa.string()), ("company", pa.string())])),
    ),
    (
        "profiles",
        pa.list_(
            pa.struct([("name", pa.string()), ("lines", pa.list_(pa.string())), ("linkedin", pa.string())])
        ),
    ),
    ("marked", pa.list_(pa.struct([("name", pa.string()), ("lines", pa.list_(pa.string()))]))),
    ("inline", pa.list_(pa.struct([("name", pa.string()), ("title", pa.string()), ("company", pa.string())]))),
    ("errors", pa.list_(pa.string())),
]


PAGES_AT_ONCE = 32  # pages whose facts a worker holds before it hands them on


def _facts_batches(batches):
    for batch in (whole.slice(at, PAGES_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, PAGES_AT_ONCE)):
        out = {name: [] for name, _ in _ARROW_FIELDS}
        for html, content in zip(batch.column("html"), batch.column("content")):
            facts = dom_facts(html.as_py(), content.as_py())
            for name, _ in _ARROW_FIELDS:
                out[name].append(facts[name])
        arrays = [batch.column("fetch_id"), batch.column("url"), batch.column("content")]
        arrays += [pa.array(out[name], type=typ) for name, typ in _ARROW_FIELDS]
        yield pa.RecordBatch.from_arrays(
            arrays, names=["fetch_id", "url", "content"] + [n for n, _ in _ARROW_FIELDS]
        )


def _ship_helpers() -> None:
    """Send the DOM helper to Python workers by value, so they need no install."""
    from pyspark import cloudpickle

    import contactflow.functions.html as html_mod
    import contactflow.operators.pages as pages_mod

    cloudpickle.register_pickle_by_value(html_mod)
    cloudpickle.register_pickle_by_value(pages_mod)


def usable_pages(pages: DataFrame) -> DataFrame:
    """Fetches whose ``ok`` is true and whose html is present."""
    return pages.filter(F.coalesce(F.col("ok"), F.lit(False)) & F.col("html").isNotNull())


def spread_pages(pages: DataFrame) -> DataFrame:
    """Pages dealt out by ``fetch_id``, so that files of any layout are parsed by all cores."""
    return pages.repartition("fetch_id")


def load_pages(spark: SparkSession, root: str) -> DataFrame:
    """The crawled page table of a folder, spread for the parsing pass."""
    return spread_pages(tables.load(spark, root, "crawled_pages"))


def page_facts(pages: DataFrame) -> DataFrame:
    """One row of raw page facts per usable fetch, plus its ``content`` and page text.

    ``text`` is the fetcher's ``content`` when non-blank, else the visible DOM
    text. A page that fails to parse yields empty facts and an ``errors`` entry
    rather than failing the job. ``content`` passes through the Arrow batches
    untouched, so no join is needed to bring it back. Pages are parsed in the
    partitions they arrive in; ``load_pages`` spreads a small table first.
    """
    _ship_helpers()
    usable = usable_pages(pages).select("fetch_id", "url", "html", "content")
    facts = usable.mapInArrow(_facts_batches, FACTS_SCHEMA)
    return facts.withColumn(
        "text", F.when(~T.is_blank("content"), F.col("content")).otherwise(F.col("dom_text"))
    )


# Array helpers -----------------------------------------------------------------
#
# Each step below is its own projection over named columns, so an array is
# computed once and then referenced, instead of being re-evaluated inside the
# lambda of the next higher-order function.


def _keep_valid(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Keep elements whose ``name`` passes the name rules, first per lowercased name.

    Sorting (key, position) pairs brings equal names together, so a page with
    many people costs little more for each of them.
    """
    keyed = F.transform(
        src, lambda x, i: F.struct(F.when(T.valid_name(x["name"]), F.lower(T.strip(x["name"]))).alias("key"), i.alias("at"))
    )
    staged = df.withColumn("_sorted", F.sort_array(F.filter(keyed, lambda k: k["key"].isNotNull())))
    fresh = F.filter("_sorted", lambda k, j: ~k["key"].eqNullSafe(F.get("_sorted", j - 1)["key"]))
    staged = staged.withColumn("_first", F.sort_array(F.transform(fresh, lambda k: k["at"])))
    return staged.withColumn(dst, F.transform("_first", lambda i: F.get(src, i))).drop("_sorted", "_first")


def _split(name: Column, collapse: bool) -> tuple[Column, Column]:
    stripped = T.strip(name)
    rest = T.rest_collapsed(stripped) if collapse else T.rest_kept(stripped)
    return T.first_word(stripped), rest


def _person(name: Column, title: Column, company: Column, linkedin: Column, collapse: bool = True) -> Column:
    first, last = _split(name, collapse)
    return F.struct(
        first.alias("first_name"),
        last.alias("last_name"),
        T.nz(title).alias("title"),
        T.nz(company).alias("company"),
        T.nz(linkedin).alias("linkedin"),
    )


def _with_roles(df: DataFrame, src: str, dst: str, linkedin: bool) -> DataFrame:
    """People with ``lines`` to people with title and company (two projections)."""
    roled = df.withColumn(
        f"{dst}_r",
        F.transform(
            src,
            lambda p: F.struct(
                p["name"].alias("name"),
                T.parse_roles(p["lines"]).alias("roles"),
                (p["linkedin"] if linkedin else F.lit("")).alias("linkedin"),
            ),
        ),
    )
    return roled.withColumn(
        dst,
        F.transform(
            f"{dst}_r",
            lambda p: _person(p["name"], p["roles"]["title"], p["roles"]["company"], p["linkedin"]),
        ),
    ).drop(f"{dst}_r")


def add_jsonld(df: DataFrame) -> DataFrame:
    staged = _keep_valid(df, "jsonld", "_jk")
    return staged.withColumn(
        "t_jsonld",
        F.transform("_jk", lambda p: _person(p["name"], p["title"], p["company"], p["linkedin"])),
    ).drop("_jk")


def add_tables(df: DataFrame) -> DataFrame:
    staged = _keep_valid(df, "table_rows", "_tk")
    return staged.withColumn(
        "t_tables", F.transform("_tk", lambda p: _person(p["name"], p["title"], p["company"], F.lit("")))
    ).drop("_tk")


def add_profiles(df: DataFrame) -> DataFrame:
    staged = _keep_valid(df, "profiles", "_pk")
    return _with_roles(staged, "_pk", "t_profiles", linkedin=True).drop("_pk")


def add_markdown(df: DataFrame) -> DataFrame:
    return _with_roles(_keep_valid(df, "marked", "_mk"), "_mk", "t_markdown", linkedin=False).drop("_mk")


def add_inline(df: DataFrame) -> DataFrame:
    """Inline people, only for pages without markdown people."""
    titled = F.filter("inline", lambda m: T.holds_title_keyword(m["title"]))
    staged = df.withColumn("_in", F.when(F.size("t_markdown") == 0, titled).otherwise(F.slice("inline", 1, 0)))
    staged = _keep_valid(staged, "_in", "_ik")
    return staged.withColumn(
        "t_inline", F.transform("_ik", lambda p: _person(p["name"], p["title"], p["company"], F.lit("")))
    ).drop("_in", "_ik")


def computed_once(people: Column) -> Column:
    """``people``, kept from being computed a second time.

    Spark filters out empty lists before it explodes them, and moves that
    filter down to the page pass as one expression that repeats every rule
    inside it. It moves no filter past a column that depends on the partition.
    """
    return F.when(F.spark_partition_id() >= 0, people)


def _explode_people(facts: DataFrame, people: str, fields: list[str], *extra: str) -> DataFrame:
    facts = facts.select("fetch_id", *extra, computed_once(F.col(people)).alias("_people"))
    rows = facts.select("fetch_id", *extra, F.posexplode("_people").alias("pos", "p"))
    return rows.select(
        "fetch_id", F.col("pos").cast("bigint").alias("pos"), *[F.col(f"p.{f}").alias(f) for f in fields], *extra
    )


def _at_card(people: DataFrame) -> DataFrame:
    """Card people numbered by their card; cards without a name leave gaps."""
    at = F.get("cards", F.col("pos").cast("int"))["pos"].cast("bigint")
    return people.withColumn("pos", F.coalesce(at, F.col("pos"))).drop("cards")


# Extractors ----------------------------------------------------------------------

PERSON_FIELDS = ["first_name", "last_name", "title", "company", "linkedin"]
# Type of a page's list of extracted people.
PEOPLE_TYPE = "array<struct<first_name:string,last_name:string,title:string,company:string,linkedin:string>>"


def speaker_cards(facts: DataFrame) -> DataFrame:
    """Speaker-card people per page (names not validated, spacing kept)."""
    staged = facts.withColumn(
        "_c",
        F.transform(
            "cards", lambda c: _person(c["name"], c["title"], c["company"], c["linkedin"], collapse=False)
        ),
    )
    return _at_card(_explode_people(staged, "_c", PERSON_FIELDS, "cards"))


def _agenda(sessions: Column) -> Column:
    return F.transform(
        sessions,
        lambda s: F.struct(
            T.first_word(T.strip(s["name"])).alias("first_name"),
            T.rest_kept(T.strip(s["name"])).alias("last_name"),
            T.nz(s["talk"]).alias("talk_title"),
            T.nz(s["linkedin"]).alias("linkedin"),
        ),
    )


def agenda_speakers(facts: DataFrame) -> DataFrame:
    """Agenda people of pages whose card selectors give no people."""
    staged = facts.filter(F.size("cards") == 0).withColumn("_a", _agenda(F.col("sessions")))
    return _explode_people(staged, "_a", ["first_name", "last_name", "talk_title", "linkedin"])


def page_speakers(facts: DataFrame) -> DataFrame:
    """Card people, else agenda people, per page, with talk titles."""
    cards = F.transform(
        "cards",
        lambda c: F.struct(
            T.first_word(T.strip(c["name"])).alias("first_name"),
            T.rest_kept(T.strip(c["name"])).alias("last_name"),
            T.nz(c["title"]).alias("title"),
            T.nz(c["company"]).alias("company"),
            T.nz(c["linkedin"]).alias("linkedin"),
            F.lit("").alias("talk_title"),
        ),
    )
    agenda = F.transform(
        _agenda(F.col("sessions")),
        lambda a: F.struct(
            a["first_name"].alias("first_name"),
            a["last_name"].alias("last_name"),
            F.lit("").alias("title"),
            F.lit("").alias("company"),
            a["linkedin"].alias("linkedin"),
            a["talk_title"].alias("talk_title"),
        ),
    )
    staged = facts.withColumn("_s", F.when(F.size("cards") > 0, cards).otherwise(agenda))
    return _at_card(_explode_people(staged, "_s", [*PERSON_FIELDS, "talk_title"], "cards"))


def jsonld_people(facts: DataFrame) -> DataFrame:
    return _explode_people(add_jsonld(facts), "t_jsonld", PERSON_FIELDS)


def table_people(facts: DataFrame) -> DataFrame:
    return _explode_people(add_tables(facts), "t_tables", ["first_name", "last_name", "title", "company"])


def profile_cards(facts: DataFrame) -> DataFrame:
    return _explode_people(add_profiles(facts), "t_profiles", PERSON_FIELDS)


def markdown_people(facts: DataFrame) -> DataFrame:
    return _explode_people(add_markdown(facts), "t_markdown", ["first_name", "last_name", "title", "company"])


def inline_people(facts: DataFrame) -> DataFrame:
    return _explode_people(
        add_inline(add_markdown(facts)), "t_inline", ["first_name", "last_name", "title", "company"]
    )


TIERS = ("jsonld", "tables", "cards", "text")


def with_tier(facts: DataFrame) -> DataFrame:
    """Per page, the chosen tier and its people: the first tier with anyone.

    The text tier is the markdown people, or the inline people when there
    are none.
    """
    staged = facts.select("fetch_id", "url", "text", "errors", "jsonld", "table_rows", "profiles", "marked", "inline")
    staged = add_inline(add_markdown(add_profiles(add_tables(add_jsonld(staged)))))
    text_tier = F.when(F.size("t_markdown") > 0, F.col("t_markdown")).otherwise(F.col("t_inline"))
    tiers = [F.col("t_jsonld"), F.col("t_tables"), F.col("t_profiles"), text_tier]
    tier = None
    people = None
    for name, arr in zip(TIERS, tiers):
        if tier is None:
            tier, people = F.when(F.size(arr) > 0, F.lit(name)), F.when(F.size(arr) > 0, arr)
        else:
            tier, people = tier.when(F.size(arr) > 0, F.lit(name)), people.when(F.size(arr) > 0, arr)
    people = people.otherwise(F.array().cast(PEOPLE_TYPE))
    return staged.select("fetch_id", "url", "text", "errors", tier.alias("tier"), computed_once(people).alias("people"))


def extract_people(facts: DataFrame, keep_url: bool = False) -> DataFrame:
    """People of the first extractor tier that finds any, per page.

    ``keep_url`` also returns each page's ``url``, for callers that need it
    without joining back to the page facts.
    """
    tiered = with_tier(facts)
    extra = ["url"] if keep_url else []
    rows = tiered.select("fetch_id", *extra, "tier", F.posexplode("people").alias("pos", "p"))
    return rows.select(
        "fetch_id",
        F.col("pos").cast("bigint").alias("pos"),
        "tier",
        *[F.col(f"p.{f}").alias(f) for f in PERSON_FIELDS],
        *extra,
    )


def extraction_report(facts: DataFrame) -> DataFrame:
    """Pages per chosen tier (``none`` when nobody was found) and pages with errors."""
    tiered = with_tier(facts)
    return tiered.groupBy(F.coalesce("tier", F.lit("none")).alias("tier")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.size("errors") > 0, 1)).alias("pages_with_errors"),
    )


def page_text(facts: DataFrame) -> DataFrame:
    return facts.select("fetch_id", "url", "text")


def page_errors(facts: DataFrame) -> DataFrame:
    """One row per page whose parse or an extractor failed, with the failures."""
    return facts.filter(F.size("errors") > 0).select("fetch_id", "url", "errors")


def pick_profile_links(facts: DataFrame) -> DataFrame:
    return facts.select(
        "fetch_id",
        T.profile_link(F.col("links")).alias("link"),
        T.profile_link(F.col("links"), ignore_case=True).alias("link_any_case"),
    )


def _path_category(url: Column) -> Column:
    from contactflow.operators.catalog import SUB_PATHS

    path = F.try_parse_url(url, F.lit("PATH"))
    mapping = F.create_map(*[x for p, c in SUB_PATHS for x in (F.lit(p), F.lit(c))])
    return F.coalesce(F.try_element_at(mapping, path), F.lit("speaker"))


def to_speakers(people: DataFrame) -> DataFrame:
    """Extracted people (with their page ``url``) in the speaker shape, without event context."""
    return people.select(
        "fetch_id",
        "pos",
        T.nz("first_name").alias("speaker_first_name"),
        T.nz("last_name").alias("speaker_last_name"),
        T.nz("title").alias("speaker_title"),
        T.nz("company").alias("company_name"),
        T.nz("linkedin").alias("speaker_linkedin"),
        _path_category(F.col("url")).alias("category"),
        T.nz("url").alias("source_url"),
    )


# Jobs over a folder of tables -------------------------------------------------


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return page_facts(load_pages(spark, root))


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    return page_text(_facts(spark, root))


def speaker_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return speaker_cards(_facts(spark, root))


def agenda_speakers_job(spark: SparkSession, root: str) -> DataFrame:
    return agenda_speakers(_facts(spark, root))


def jsonld_people_job(spark: SparkSession, root: str) -> DataFrame:
    return jsonld_people(_facts(spark, root))


def table_people_job(spark: SparkSession, root: str) -> DataFrame:
    return table_people(_facts(spark, root))


def profile_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_cards(_facts(spark, root))


def markdown_people_job(spark: SparkSession, root: str) -> DataFrame:
    return markdown_people(_facts(spark, root))


def inline_people_job(spark: SparkSession, root: str) -> DataFrame:
    return inline_people(_facts(spark, root))


def extract_people_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_people(_facts(spark, root))


def pick_profile_links_job(spark: SparkSession, root: str) -> DataFrame:
    return pick_profile_links(_facts(spark, root))


def extraction_report_job(spark: SparkSession, root: str) -> DataFrame:
    return extraction_report(_facts(spark, root))


def page_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return page_errors(_facts(spark, root))


def to_speakers_job(spark: SparkSession, root: str) -> DataFrame:
    return to_speakers(extract_people(_facts(spark, root), keep_url=True))
