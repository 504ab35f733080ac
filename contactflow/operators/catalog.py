"""Event catalogs: stored search replies and saved snapshots to event rows.

Snapshot bodies and search replies are JSON text held in table cells. They are
parsed with Spark's strict JSON parser into ``VARIANT`` values, so any shape
of envelope or event is read by path without a fixed schema, and every step
stays a JVM-side expression over the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contactflow import tables
from contactflow.functions import dates as D
from contactflow.functions import sqltext as Q
from contactflow.functions import text as T

# Text and array fields an event may carry, in output order.
EVENT_TEXT_FIELDS = ("name", "date", "location", "website_url", "description")
EVENT_EXTRA_FIELDS = ("city", "country", "organizer")
EVENT_TAIL_FIELDS = ("sector", "audience", "type", "member_focus")

# Sub-paths crawled under each event website, with the category of people
# expected there.
SUB_PATHS = (
    ("/speakers", "speaker"),
    ("/speaker", "speaker"),
    ("/speakers-2026", "speaker"),
    ("/speakers-2025", "speaker"),
    ("/keynotes", "speaker"),
    ("/agenda", "speaker"),
    ("/program", "speaker"),
    ("/schedule", "speaker"),
    ("/panelists", "speaker"),
    ("/faculty", "speaker"),
    ("/sponsors", "sponsor"),
    ("/sponsor", "sponsor"),
    ("/exhibitors", "sponsor"),
    ("/partners", "sponsor"),
    ("/committee", "committee"),
    ("/organizing-committee", "committee"),
    ("/advisory-board", "committee"),
    ("/board", "committee"),
    ("/attendees", "attendee"),
    ("/who-attends", "attendee"),
    ("/attendee-profile", "attendee"),
)

# Keywords the shortlist favours when no others are given.
DEFAULT_SHORTLIST_KEYWORDS = ("fundraising", "deal sourcing", "private markets", "alternatives")


def strict_json(text: Column) -> Column:
    """Parse one JSON document strictly into a VARIANT, null when invalid.

    The parser stops at the end of the first value, so the text is put into an
    array before a closing mark: exactly the document and the mark must come
    out. The parser itself rejects single quotes, trailing commas, NaN and
    duplicate keys.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of document"]')))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == "end of document")
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _utc_timestamp(text: Column) -> Column:
    """ISO text to a timestamp; text without a zone is read as UTC."""
    t = F.regexp_replace(text, r"T(\d\d:\d\d)(Z|[+-]\d\d:?\d\d)?$", "T$1:00$2")
    t = F.when(t.rlike(r"(Z|[+-]\d\d:?\d\d)$"), t).otherwise(F.concat(t, F.lit("Z")))
    return t.try_cast("timestamp")


def event_fields(ev: Column) -> list[Column]:
    """Catalog columns of one event VARIANT (absent fields are null)."""

    def s(name: str) -> Column:
        return F.try_variant_get(ev, f"$.{name}", "string")

    def arr(name: str) -> Column:
        return F.try_variant_get(ev, f"$.{name}", "array<string>")

    website = F.when(~T.is_blank(s("website_url")), s("website_url")).otherwise(s("url"))
    return [
        s("name").alias("name"),
        s("date").alias("date"),
        s("location").alias("location"),
        website.alias("website_url"),
        s("description").alias("description"),
        arr("categories").alias("categories"),
        *[s(f).alias(f) for f in EVENT_EXTRA_FIELDS],
        arr("topics").alias("topics"),
        *[s(f).alias(f) for f in EVENT_TAIL_FIELDS],
    ]


def _parsed_snapshots(snapshots: DataFrame) -> DataFrame:
    doc = strict_json(F.col("body"))
    return snapshots.select("snapshot_id", "written_at", doc.alias("doc"))


def _events_array(doc: Column) -> Column:
    as_list = F.try_variant_get(doc, "$", "array<variant>")
    in_envelope = F.try_variant_get(doc, "$.events", "array<variant>")
    return F.when(_is_object(doc), in_envelope).otherwise(as_list)


def read_catalog(snapshots: DataFrame) -> DataFrame:
    """Saved snapshots to one row per event object, with snapshot and position.

    The body is an envelope ``{prompt, mode?, discovered_at?, events}`` or a
    bare array of events. ``mode`` defaults to ``events``; ``discovered_at``
    falls back to the row's ``written_at``. Unparseable bodies give no rows.
    """
    parsed = _parsed_snapshots(snapshots).filter(F.col("doc").isNotNull())
    env = F.col("doc")
    envelope = parsed.select(
        "snapshot_id",
        F.when(_is_object(env), F.try_variant_get(env, "$.prompt", "string")).alias("prompt"),
        F.coalesce(
            F.when(_is_object(env), F.try_variant_get(env, "$.mode", "string")), F.lit("events")
        ).alias("mode"),
        F.coalesce(
            _utc_timestamp(F.try_variant_get(env, "$.discovered_at", "string")), F.col("written_at")
        ).alias("discovered_at"),
        F.posexplode(_events_array(env)).alias("position", "ev"),
    )
    events = envelope.filter(_is_object(F.col("ev")))
    return events.select(
        "snapshot_id",
        F.col("position").cast("bigint").alias("position"),
        "prompt",
        "mode",
        "discovered_at",
        *event_fields(F.col("ev")),
    )


def catalog_quarantine(snapshots: DataFrame) -> DataFrame:
    """Snapshots that give no events, with the reason.

    ``bad_json`` for a body that is not one valid JSON document, ``no_events``
    for a document without an events array.
    """
    parsed = _parsed_snapshots(snapshots)
    reason = F.when(F.col("doc").isNull(), F.lit("bad_json")).when(
        _events_array(F.col("doc")).isNull(), F.lit("no_events")
    )
    return parsed.select("snapshot_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def strip_trailing_slashes(c: Column | str) -> Column:
    return F.regexp_replace(T.col_of(c), "/+$", "")


def require_website(events: DataFrame) -> DataFrame:
    """Events with a website, trailing ``/`` removed; others drop."""
    site = strip_trailing_slashes("website_url")
    return events.select("snapshot_id", "position", "name", site.alias("website")).filter(
        F.col("website").isNotNull() & (F.col("website") != "")
    )


def dedupe_catalog(events: DataFrame) -> DataFrame:
    """One row per event (normalised name and date) across all snapshots.

    The newest snapshot's version wins (latest ``discovered_at``, then the
    smallest snapshot and position); ``n_snapshots`` counts snapshots holding
    the event. One aggregation with map-side combine.
    """
    keyed = events.select(
        T.norm("name").alias("_name"),
        T.norm("date").alias("_date"),
        "snapshot_id",
        F.struct(
            (-F.unix_micros("discovered_at")).alias("_newest"),
            "snapshot_id",
            "position",
            "name",
            "date",
        ).alias("_row"),
    )
    best = keyed.groupBy("_name", "_date").agg(
        F.min("_row").alias("_row"), F.count_distinct("snapshot_id").alias("n_snapshots")
    )
    return best.select("_row.snapshot_id", "_row.position", "_row.name", "_row.date", "n_snapshots")


TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"  # of written snapshots, to the microsecond


def write_catalog(events: DataFrame) -> DataFrame:
    """Snapshot envelopes: prompt, mode, time and the events in position order.

    The per-snapshot event list is bounded by one snapshot's size.
    """
    item = F.struct(
        "position",
        F.struct(
            *[F.col(c) for c in EVENT_TEXT_FIELDS], F.col("categories")
        ).alias("event"),
    )
    grouped = events.groupBy("snapshot_id").agg(
        F.first("prompt").alias("prompt"),
        F.first("mode").alias("mode"),
        F.first("discovered_at").alias("discovered_at"),
        F.sort_array(F.collect_list(item)).alias("_items"),
    )
    return grouped.select(
        "snapshot_id",
        "prompt",
        "mode",
        "discovered_at",
        F.transform("_items", lambda x: x["event"]).alias("events"),
    )


def write_catalog_files(envelopes: DataFrame, path: str) -> None:
    """Write each snapshot envelope as one JSON document (one per line).

    ``path`` must not exist yet; nothing already there is replaced.
    """
    envelopes.write.option("timestampFormat", TIME_FORMAT).json(path)


def read_catalog_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Snapshot envelopes written by ``write_catalog_files``."""
    return spark.read.option("timestampFormat", TIME_FORMAT).schema(schema).json(path)


def select_events(picks: DataFrame, events: DataFrame) -> DataFrame:
    """Events picked by 1-based number within their snapshot.

    Picks outside ``1..n`` give nothing; repeated picks repeat the event.
    Events are numbered within each snapshot (a snapshot is small), and the
    picks meet them in an equi-join on (snapshot, number).
    """
    w = Window.partitionBy("snapshot_id").orderBy("position")
    numbered = events.select(
        "snapshot_id", "position", "name", F.row_number().over(w).alias("_no")
    )
    joined = picks.join(
        numbered,
        (picks["snapshot_id"] == numbered["snapshot_id"]) & (picks["position"] == numbered["_no"]),
    )
    return joined.select(
        picks["selection_id"],
        picks["sel_pos"],
        numbered["snapshot_id"],
        numbered["position"],
        numbered["name"],
    )


def _paths_array() -> Column:
    return F.array(
        F.struct(F.lit("").alias("path"), F.lit("").alias("category")),
        *[F.struct(F.lit(p).alias("path"), F.lit(c).alias("category")) for p, c in SUB_PATHS],
    )


def expand_frontier(events: DataFrame) -> DataFrame:
    """The 22 URLs to crawl per event with a website: the base and 21 sub-paths.

    URLs are the base plus distinct non-empty suffixes, so each URL occurs
    once per event by construction.
    """
    base = strip_trailing_slashes("website_url")
    with_base = events.select("snapshot_id", "position", base.alias("_base")).filter(
        F.col("_base").isNotNull() & (F.col("_base") != "")
    )
    exploded = with_base.select(
        "snapshot_id", "position", "_base", F.posexplode(_paths_array()).alias("url_pos", "_p")
    )
    return exploded.select(
        "snapshot_id",
        "position",
        F.col("url_pos").cast("int").alias("url_pos"),
        F.concat("_base", "_p.path").alias("url"),
        F.col("_p.category").alias("category"),
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Each URL's latest fetch (by ``fetched_at``, then ``fetch_id``) and whether it is usable.

    Only small columns travel through the aggregation; page bodies are joined
    back later by ``fetch_id`` where needed.
    """
    usable = F.coalesce(F.col("ok"), F.lit(False)) & F.col("html").isNotNull()
    latest = pages.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", usable.alias("usable")), F.struct("fetched_at", "fetch_id")).alias("_f")
    )
    return latest.select("url", "_f.fetch_id", "_f.usable")


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """Each URL's latest fetch id, read from the small columns only.

    Jobs that go on to parse the page decide usability in that same scan,
    so the ``html`` column is read once per job.
    """
    latest = pages.groupBy("url").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    return latest


def attach_pages(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """Each frontier URL with its latest fetch id and whether that fetch is usable."""
    joined = frontier.join(latest_fetches(pages), "url", "left")
    return joined.select(
        "snapshot_id",
        "position",
        "url_pos",
        "fetch_id",
        F.coalesce(F.col("usable"), F.lit(False)).alias("usable"),
    )


def missing_pages(attached: DataFrame, frontier: DataFrame) -> DataFrame:
    """Frontier URLs without a usable page."""
    return frontier.join(
        attached.filter(~F.col("usable")), ["snapshot_id", "position", "url_pos"], "left_semi"
    )


def parse_event_dates(events: DataFrame) -> DataFrame:
    """Start date, end date and precision of each event's date text."""
    parsed = D.add_event_dates(events.select("snapshot_id", "position", "date"))
    return parsed.select("snapshot_id", "position", "start_date", "end_date", "precision")


def _base_text() -> Column:
    return F.lower(
        F.concat_ws(
            " ",
            "name",
            "description",
            F.array_join(F.coalesce("categories", F.array().cast("array<string>")), " "),
            F.array_join(F.coalesce("topics", F.array().cast("array<string>")), " "),
        )
    )


def _any_in(text: Column, words: Sequence[str]) -> Column:
    ws = [w.lower() for w in words if w and w.strip()]
    if not ws:
        return F.lit(True)
    return F.exists(F.array(*[F.lit(w) for w in ws]), lambda w: F.contains(text, w))


def filter_catalog(
    events: DataFrame,
    types: Sequence[str] = (),
    keywords: Sequence[str] = (),
    sectors: Sequence[str] = (),
    audiences: Sequence[str] = (),
    excluded: Sequence[str] = (),
    month_window: tuple[str, str] | None = None,
    require_website: bool = False,
) -> DataFrame:
    """Events meeting search criteria; each empty list passes.

    Case-insensitive substring tests, OR within a list and AND between lists.
    With a ``(YYYY-MM, YYYY-MM)`` window the parsed start and end must lie in
    it; events whose date does not parse are kept and flagged.
    """
    events = D.add_event_dates(events)
    base = _base_text()
    sector_text = F.when(F.col("sector").isNull(), base).otherwise(F.lower("sector"))
    audience_text = F.when(F.col("audience").isNull(), base).otherwise(F.lower("audience"))
    parsed = {"start_date": F.col("start_date"), "end_date": F.col("end_date")}
    unparsed = F.col("start_date").isNull()
    cond = _any_in(base, types) & _any_in(base, keywords)
    cond = cond & _any_in(sector_text, sectors) & _any_in(audience_text, audiences)
    exc = [w.lower() for w in excluded if w and w.strip()]
    if exc:
        cond = cond & ~_any_in(base, exc)
    if month_window is not None:
        lo = F.to_date(F.lit(month_window[0] + "-01"))
        hi = F.last_day(F.to_date(F.lit(month_window[1] + "-01")))
        inside = (parsed["start_date"] >= lo) & (parsed["end_date"] <= hi)
        cond = cond & (unparsed | inside)
    if require_website:
        site = strip_trailing_slashes("website_url")
        cond = cond & site.isNotNull() & (site != "")
    return events.filter(cond).select("snapshot_id", "position", "name", unparsed.alias("date_unparsed"))


def _n_hits(keywords: Sequence[str]) -> Column:
    """How many distinct keywords an event's text contains."""
    base = _base_text()
    ws = list(dict.fromkeys(w.lower() for w in keywords if w))
    return F.size(F.filter(F.array(*[F.lit(w) for w in ws]), lambda w: F.contains(base, w))) if ws else F.lit(0)


def shortlist_events(
    events: DataFrame, keywords: Sequence[str] = DEFAULT_SHORTLIST_KEYWORDS, n: int = 40
) -> DataFrame:
    """Per snapshot, the ``n`` events hitting the most keywords, earlier first on ties."""
    w = Window.partitionBy("snapshot_id").orderBy(F.col("hits").desc(), F.col("position"))
    ranked = events.select("snapshot_id", "position", _n_hits(keywords).cast("int").alias("hits")).withColumn(
        "rank", F.row_number().over(w).cast("int")
    )
    return ranked.filter(F.col("rank") <= n).select("snapshot_id", "position", "rank", "hits")


# What the organisers' search for events to crawl asks for.
SEARCH_BRIEF = {
    "types": ("conference", "summit", "forum", "symposium"),
    "sectors": (
        "private equity", "venture capital", "institutional investing", "asset management",
        "hedge funds", "capital markets", "family offices / LPs",
    ),
    "audiences": ("institutional investors", "LPs and GPs", "allocators", "fund managers"),
    "month_window": ("2026-09", "2027-06"),
    "excluded": ("webinar", "virtual only", "crypto retail", "job fair"),
    "require_website": True,
}
SEARCH_TOPICS = ("fundraising", "deal sourcing", "private markets", "alternatives")


def discovery_shortlist(events: DataFrame, brief: dict = SEARCH_BRIEF, topics: Sequence[str] = SEARCH_TOPICS, n: int = 40) -> DataFrame:
    """The ``n`` best distinct events of all catalogs that meet a search brief, by topics mentioned, newest first."""
    at = ["snapshot_id", "position"]
    passing = events.join(filter_catalog(events, **brief).select(*at), at, "left_semi")
    best = passing.join(dedupe_catalog(passing).select(*at), at, "left_semi")
    best = best.withColumns({"hits": _n_hits(topics), "website": strip_trailing_slashes("website_url")})
    order = [F.desc("hits"), F.desc("discovered_at"), *at]
    ranked = best.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))  # n rows
    return ranked.select(*at, "rank", "hits", "name", "date", "website")


# Stored search replies ---------------------------------------------------------


def reply_text(responses: DataFrame) -> Column:
    """Text of a reply: its ``text`` blocks joined, else the streamed text; stripped."""
    blocks = F.filter("blocks", lambda b: b["type"] == F.lit("text"))
    joined = F.array_join(F.transform(blocks, lambda b: F.coalesce(b["text"], F.lit(""))), "")
    joined = F.coalesce(joined, F.lit(""))
    return T.strip(F.when(T.is_blank(joined), T.nz("streamed_text")).otherwise(joined))


def _parsed_replies(responses: DataFrame) -> DataFrame:
    text = reply_text(responses)
    start = F.instr(text, "[")
    end = F.length(text) - F.locate("]", F.reverse(text)) + 1
    has_span = (start > 0) & (F.locate("]", F.reverse(text)) > 0) & (end > start)
    span = F.when(has_span, F.substring(text, start, end - start + 1))
    doc = strict_json(span)
    arr = F.try_variant_get(doc, "$", "array<variant>")
    return responses.select(
        "*",
        has_span.alias("_has_span"),
        F.when(F.schema_of_variant(doc).startswith("ARRAY"), arr).alias("_events"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Per reply: whether it holds a JSON array of events, its length, or why not."""
    parsed = _parsed_replies(responses)
    ok = F.col("_events").isNotNull()
    reason = F.when(ok, F.lit(None).cast("string")).when(~F.col("_has_span"), F.lit("no_array")).otherwise(
        F.lit("bad_json")
    )
    return parsed.select(
        "response_id",
        ok.alias("ok"),
        F.when(ok, F.size("_events")).otherwise(0).cast("bigint").alias("n_events"),
        reason.alias("reason"),
    )


def discover_catalog(responses: DataFrame) -> DataFrame:
    """Parsed replies as catalog rows, one per event object, in snapshot shape."""
    parsed = _parsed_replies(responses).filter(F.col("_events").isNotNull())
    exploded = parsed.select(
        "response_id",
        "prompt",
        F.coalesce("mode", F.lit("events")).alias("mode"),
        F.col("requested_at").alias("discovered_at"),
        F.posexplode("_events").alias("position", "ev"),
    ).filter(_is_object(F.col("ev")))
    return exploded.select(
        "response_id",
        F.col("position").cast("bigint").alias("position"),
        "prompt",
        "mode",
        "discovered_at",
        *event_fields(F.col("ev")),
    )


def write_discovered_snapshots(responses: DataFrame, path: str) -> None:
    """Write one snapshot envelope per parsed reply and one error row per failed reply."""
    events = discover_catalog(responses).withColumnRenamed("response_id", "snapshot_id")
    write_catalog_files(write_catalog(events), f"{path}/snapshots")
    parse_responses(responses).filter(~F.col("ok")).write.parquet(f"{path}/errors")


# Jobs over a folder of tables -------------------------------------------------


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_catalog(tables.load(spark, root, "catalog_snapshots"))


def catalog_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_quarantine(tables.load(spark, root, "catalog_snapshots"))


def read_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root)


def require_website_job(spark: SparkSession, root: str) -> DataFrame:
    return require_website(_events(spark, root))


def dedupe_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_catalog(_events(spark, root))


def write_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all catalogs as JSON documents; return the envelopes read back."""
    envelopes = write_catalog(_events(spark, root))
    path = tables.scratch_dir(spark, "catalogs")
    write_catalog_files(envelopes, path)
    return read_catalog_files(spark, path, envelopes.schema)


def discovery_shortlist_job(spark: SparkSession, root: str) -> DataFrame:
    return discovery_shortlist(_events(spark, root))


def select_events_job(spark: SparkSession, root: str) -> DataFrame:
    return select_events(tables.load(spark, root, "event_picks"), _events(spark, root))


def expand_frontier_job(spark: SparkSession, root: str) -> DataFrame:
    return expand_frontier(_events(spark, root))


def attach_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return attach_pages(expand_frontier(_events(spark, root)), tables.load(spark, root, "crawled_pages"))


def parse_event_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_event_dates(_events(spark, root))


def filter_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_catalog(_events(spark, root))


def shortlist_events_job(spark: SparkSession, root: str) -> DataFrame:
    return shortlist_events(_events(spark, root))


def parse_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_responses(tables.load(spark, root, "discovery_responses"))


def discover_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Write a snapshot for each parsed reply and the errors of the others; return the events."""
    responses = tables.load(spark, root, "discovery_responses")
    write_discovered_snapshots(responses, tables.scratch_dir(spark, "discovered"))
    return discover_catalog(responses)


# DuckDB SQL stating what each job returns, compared with the job in tests ----

def _event_columns_sql(ev: str = "ev") -> str:
    def s(f: str) -> str:
        return f"json_extract_string({ev}, '$.{f}')"

    def arr(f: str) -> str:
        return f"TRY_CAST(json_extract({ev}, '$.{f}') AS VARCHAR[])"

    website = f"CASE WHEN NOT {Q.blank(s('website_url'))} THEN {s('website_url')} ELSE {s('url')} END"
    cols = [
        f"{s('name')} AS name", f"{s('date')} AS date", f"{s('location')} AS location",
        f"{website} AS website_url", f"{s('description')} AS description",
        f"{arr('categories')} AS categories",
        *[f"{s(f)} AS {f}" for f in EVENT_EXTRA_FIELDS],
        f"{arr('topics')} AS topics",
        *[f"{s(f)} AS {f}" for f in EVENT_TAIL_FIELDS],
    ]
    return ", ".join(cols)


CATALOG_EVENTS_SQL = f"""
WITH d AS (
  SELECT snapshot_id, written_at, CAST(body AS JSON) AS doc
  FROM catalog_snapshots WHERE json_valid(body)),
e AS (
  SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN json_extract(doc, '$.events') ELSE doc END AS evs
  FROM d),
x AS (SELECT *, CAST(evs AS JSON[]) AS arr FROM e WHERE json_type(evs) = 'ARRAY'),
u AS (SELECT x.*, i AS position, arr[i + 1] AS ev FROM x, range(len(arr)) t(i))
SELECT snapshot_id, position,
  CASE WHEN json_type(doc) = 'OBJECT' THEN json_extract_string(doc, '$.prompt') END AS prompt,
  coalesce(CASE WHEN json_type(doc) = 'OBJECT' THEN json_extract_string(doc, '$.mode') END, 'events') AS mode,
  coalesce(TRY_CAST(json_extract_string(doc, '$.discovered_at') AS TIMESTAMPTZ), written_at) AS discovered_at,
  {_event_columns_sql()}
FROM u WHERE json_type(ev) = 'OBJECT'
"""

_EVENTS = f"({CATALOG_EVENTS_SQL})"

EVENTS_WITH_WEBSITE_SQL = f"""
SELECT snapshot_id, position, name, regexp_replace(website_url, '/+$', '') AS website
FROM {_EVENTS} WHERE coalesce(regexp_replace(website_url, '/+$', ''), '') <> ''
"""

_PATHS_SQL = "[" + ", ".join(
    [f"{{'path': '', 'category': ''}}"] + [f"{{'path': '{p}', 'category': '{c}'}}" for p, c in SUB_PATHS]
) + "]"

FRONTIER_SQL = f"""
WITH b AS (
  SELECT snapshot_id, position, regexp_replace(website_url, '/+$', '') AS base FROM {_EVENTS}
  WHERE coalesce(regexp_replace(website_url, '/+$', ''), '') <> '')
SELECT snapshot_id, position, CAST(i AS INTEGER) AS url_pos,
  base || ({_PATHS_SQL})[i + 1].path AS url, ({_PATHS_SQL})[i + 1].category AS category
FROM b, range(22) t(i)
"""

FRONTIER_FETCHES_SQL = f"""
WITH f AS ({FRONTIER_SQL}),
l AS (
  SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
    arg_max(coalesce(ok, false) AND html IS NOT NULL, (fetched_at, fetch_id)) AS usable
  FROM crawled_pages GROUP BY url)
SELECT f.snapshot_id, f.position, f.url_pos, l.fetch_id, coalesce(l.usable, false)
FROM f LEFT JOIN l USING (url)
"""

PICKED_EVENTS_SQL = f"""
WITH n AS (
  SELECT snapshot_id, position, name,
    row_number() OVER (PARTITION BY snapshot_id ORDER BY position) AS no
  FROM {_EVENTS})
SELECT p.selection_id, p.sel_pos, n.snapshot_id, n.position, n.name
FROM event_picks p JOIN n ON p.snapshot_id = n.snapshot_id AND p.position = n.no
"""

NEWEST_EVENT_VERSIONS_SQL = f"""
WITH k AS (SELECT *, {Q.norm('name')} AS nk, {Q.norm('date')} AS dk FROM {_EVENTS})
SELECT snapshot_id, position, name, date,
  count(DISTINCT snapshot_id) OVER (PARTITION BY nk, dk) AS n_snapshots
FROM k
QUALIFY row_number() OVER (PARTITION BY nk, dk ORDER BY discovered_at DESC, snapshot_id, position) = 1
"""

_KEYWORDS_SQL = "[" + ", ".join(f"'{w}'" for w in DEFAULT_SHORTLIST_KEYWORDS) + "]"

SHORTLIST_SQL = f"""
WITH b AS (
  SELECT snapshot_id, position, lower(concat_ws(' ', name, description,
    array_to_string(categories, ' '), array_to_string(topics, ' '))) AS base
  FROM {_EVENTS}),
h AS (
  SELECT snapshot_id, position,
    CAST(len(list_filter({_KEYWORDS_SQL}, lambda w: contains(base, w))) AS INTEGER) AS hits
  FROM b)
SELECT snapshot_id, position,
  CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY hits DESC, position) AS INTEGER) AS rank, hits
FROM h QUALIFY rank <= 40
"""

_REPLY_TEXT_SQL = f"""
  SELECT response_id, prompt, mode, requested_at,
    {Q.strip("CASE WHEN " + Q.blank("t") + " THEN streamed_text ELSE t END")} AS text
  FROM (SELECT *, coalesce(array_to_string(list_transform(
      list_filter(blocks, lambda b: b.type = 'text'), lambda b: coalesce(b.text, '')), ''), '') AS t
    FROM discovery_responses)"""

REPLY_ARRAYS_SQL = f"""
WITH r AS ({_REPLY_TEXT_SQL}),
s AS (
  SELECT *, strpos(text, '[') AS a, length(text) - strpos(reverse(text), ']') + 1 AS z,
    strpos(reverse(text), ']') AS zr FROM r),
p AS (
  SELECT response_id, a > 0 AND zr > 0 AND z > a AS has_span,
    CASE WHEN a > 0 AND zr > 0 AND z > a THEN substring(text, a, z - a + 1) END AS span FROM s),
v AS (
  SELECT response_id, has_span,
    CASE WHEN json_valid(span) THEN json_type(CAST(CASE WHEN json_valid(span) THEN span END AS JSON)) END AS kind,
    CASE WHEN json_valid(span) THEN span END AS doc
  FROM p)
SELECT response_id, coalesce(kind = 'ARRAY', false) AS ok,
  CASE WHEN kind = 'ARRAY' THEN json_array_length(CAST(doc AS JSON)) ELSE 0 END AS n_events,
  CASE WHEN kind = 'ARRAY' THEN NULL WHEN has_span THEN 'bad_json' ELSE 'no_array' END AS reason
FROM v
"""

DISCOVERED_EVENTS_SQL = f"""
WITH r AS ({_REPLY_TEXT_SQL}),
s AS (
  SELECT *, strpos(text, '[') AS a, length(text) - strpos(reverse(text), ']') + 1 AS z,
    strpos(reverse(text), ']') AS zr FROM r),
p AS (
  SELECT *, CASE WHEN a > 0 AND zr > 0 AND z > a THEN substring(text, a, z - a + 1) END AS span FROM s),
v AS (
  SELECT *, CASE WHEN json_valid(span) THEN CAST(span AS JSON) END AS doc FROM p),
x AS (
  SELECT *, CAST(doc AS JSON[]) AS arr FROM v
  WHERE CASE WHEN doc IS NOT NULL THEN json_type(doc) = 'ARRAY' ELSE false END),
u AS (SELECT x.*, i AS position, arr[i + 1] AS ev FROM x, range(len(arr)) t(i))
SELECT response_id, position, prompt, coalesce(mode, 'events') AS mode, requested_at AS discovered_at,
  {_event_columns_sql()}
FROM u WHERE json_type(ev) = 'OBJECT'
"""

SNAPSHOT_ENVELOPES_SQL = f"""
SELECT snapshot_id, any_value(prompt), any_value(mode), any_value(discovered_at),
  list({{'name': name, 'date': date, 'location': location, 'website_url': website_url,
    'description': description, 'categories': categories}} ORDER BY position) AS events
FROM {_EVENTS} GROUP BY snapshot_id
"""

SQL_CASES = [
    (read_catalog_job, CATALOG_EVENTS_SQL),
    (discover_catalog_job, DISCOVERED_EVENTS_SQL),
    (write_catalog_job, SNAPSHOT_ENVELOPES_SQL),
    (require_website_job, EVENTS_WITH_WEBSITE_SQL),
    (expand_frontier_job, FRONTIER_SQL),
    (attach_pages_job, FRONTIER_FETCHES_SQL),
    (select_events_job, PICKED_EVENTS_SQL),
    (dedupe_catalog_job, NEWEST_EVENT_VERSIONS_SQL),
    (shortlist_events_job, SHORTLIST_SQL),
    (parse_responses_job, REPLY_ARRAYS_SQL),
]
