"""Speaker pages of configured events: their people with event context, and what changed between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import text as T
from contactflow.operators import pages as P
from contactflow.operators.build import UNKNOWN_EVENT, route_sources
from contactflow.operators.catalog import strip_trailing_slashes
from contactflow.operators.matching import name_key


def _people(pages: DataFrame) -> DataFrame:
    """Card people, else agenda people, of each usable fetch."""
    return P.page_speakers(P.page_facts(pages.withColumn("content", F.lit(None).cast("string"))))


def speaker_page_changes(pages: DataFrame) -> DataFrame:
    """Who was added to, removed from or changed on a speaker page from one usable fetch to the next.

    Fetches of one address, with or without a trailing slash, form a series.
    Each fetch's people count as they are for it and as they were for the
    next one, so one grouping by fetch and name compares all neighbours.
    ``title`` and ``company`` are the later values, for ``removed`` the last known.
    """
    fetches = P.usable_pages(pages).select("fetch_id", "fetched_at", strip_trailing_slashes("url").alias("page_url"))
    series = Window.partitionBy("page_url").orderBy("fetched_at", "fetch_id")
    fetches = fetches.select(
        "fetch_id", "page_url", F.lead("fetch_id").over(series).alias("next_id"), F.lag("fetch_id").over(series).isNotNull().alias("later")
    )
    named = _people(pages).withColumn("name_key", name_key("first_name", "last_name")).where("name_key != ''")
    values = F.min(F.struct("pos", T.nz("title").alias("title"), T.nz("company").alias("company")))
    listed = named.groupBy("fetch_id", "name_key").agg(values.alias("v")).select("fetch_id", "name_key", F.struct("v.title", "v.company").alias("person"))
    listed = listed.join(fetches, "fetch_id")
    sides = F.array(
        F.struct(F.when(F.col("later"), F.col("fetch_id")).alias("fetch_id"), F.col("person").alias("now"), F.lit(None).alias("before")),
        F.struct(F.col("next_id").alias("fetch_id"), F.lit(None).alias("now"), F.col("person").alias("before")),
    )
    rows = listed.select("name_key", "page_url", F.inline(sides)).where("fetch_id is not null")
    compared = rows.groupBy("fetch_id", "name_key", "page_url").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    value = F.coalesce("now", "before")
    differing = compared.where(~F.col("now").eqNullSafe(F.col("before")))
    return differing.select("fetch_id", "name_key", "page_url", change.alias("change"), value["title"].alias("title"), value["company"].alias("company"))


def attach_event_all_sources(sources: DataFrame, pages: DataFrame) -> DataFrame:
    """People of every page source's newest fetch, with the source's event context.

    Addresses agree but for trailing slashes. If the newest fetch is not
    usable, no older one stands in. Sources that share a page each get all
    its people.
    """
    routed = route_sources(sources).where("route = 'html'").select("source_id", strip_trailing_slashes("url").alias("page_url"))
    fetches = pages.select(strip_trailing_slashes("url").alias("page_url"), "fetch_id", "fetched_at")
    newest = fetches.groupBy("page_url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest")).select("page_url", "newest.fetch_id")
    found = routed.join(newest, "page_url").select("source_id", "fetch_id")
    people = _people(pages.join(found.select("fetch_id").distinct(), "fetch_id", "left_semi"))
    context = sources.select("source_id", F.coalesce("name", F.lit(UNKNOWN_EVENT)).alias("event_name"), T.nz("event_date").alias("event_date"), T.nz("event_location").alias("event_location"))
    return found.join(people, "fetch_id").join(context, "source_id").select(
        "source_id",
        "pos",
        *[T.nz(c).alias(c) for c in (*P.PERSON_FIELDS, "talk_title")],
        "event_name",
        "event_date",
        "event_location",
        T.guess_website("company").alias("website"),
        F.lit("").alias("city"),
        F.lit("").alias("state"),
    )


def _source_pages(spark: SparkSession, root: str) -> DataFrame:
    return P.spread_pages(tables.load(spark, root, "source_pages"))


def speaker_page_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return speaker_page_changes(_source_pages(spark, root))


def attach_event_all_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return attach_event_all_sources(tables.load(spark, root, "source_events"), _source_pages(spark, root))
