"""Speaker pages of configured events: people with context, and changes between fetches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from contactflow import tables
from contactflow.operators import pages as P
from contactflow.operators.matching import name_key
from contactflow.operators.source_pages import attach_event_all_sources, speaker_page_changes

SCHEMA = "fetch_id long, url string, ok boolean, html string, fetched_at timestamp"


def page(*people):
    # a speaker page made up for the test
    cards = "".join(f'<div class="speaker"><h3>{n}</h3><p class="title">{t}</p><p class="company">{c}</p></div>' for n, t, c in people)
    return f"<html><body>{cards}</body></html>"


def day(n):
    return dt.datetime(2026, 1, n)


def test_changes_between_fetches(spark):
    ann, bob = ("Ann Lee", "CEO", "Acme"), ("Bob Ray", "CFO", "Acme")
    rows = [
        (1, "https://a.example/s", True, page(ann, bob), day(1)),
        (2, "https://a.example/s/", True, page(("ann  LEE", "CEO", "Acme"), ("Cy Fox", "", "")), day(2)),
        (3, "https://a.example/s", False, page(), day(3)),
        (4, "https://a.example/s", True, None, day(3)),
        (6, "https://a.example/s", True, page(), day(4)),
        (5, "https://a.example/s", True, page(("Ann Lee", "Chair", "Acme"), ("Ann Lee", "late copy", "")), day(4)),
        (7, "https://b.example", None, page(bob), day(1)),
        (8, "https://b.example", True, page(bob), day(2)),
    ]
    got = {tuple(r) for r in speaker_page_changes(spark.createDataFrame(rows, SCHEMA)).collect()}
    url = "https://a.example/s"
    assert got == {
        (2, "bob ray", url, "removed", "CFO", "Acme"),
        (2, "cy fox", url, "added", "", ""),
        (5, "cy fox", url, "removed", "", ""),
        (5, "ann lee", url, "changed", "Chair", "Acme"),
        (6, "ann lee", url, "removed", "Chair", "Acme"),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_list_with_all_changes_is_the_last_list(spark, data_dir, folder):
    pages = tables.load(spark, os.path.join(data_dir, folder), "source_pages")
    people = P.page_speakers(P.page_facts(P.spread_pages(pages).selectExpr("*", "string(null) as content")))
    lists = {}
    rows = people.select("fetch_id", "pos", name_key("first_name", "last_name").alias("k"), "title", "company").collect()
    for r in sorted(rows, key=lambda r: r.pos):
        if r.k:
            lists.setdefault(r.fetch_id, {}).setdefault(r.k, (r.title, r.company))
    series = {}
    for r in sorted(pages.where("ok and html is not null").select("url", "fetched_at", "fetch_id").collect(), key=lambda r: (r.fetched_at, r.fetch_id)):
        series.setdefault(r.url.rstrip("/"), []).append(r.fetch_id)
    changes = {}
    for r in speaker_page_changes(pages).collect():
        changes.setdefault(r.fetch_id, []).append(r)
    assert changes
    for fetches in series.values():
        held = dict(lists.get(fetches[0], {}))
        assert fetches[0] not in changes
        for fetch in fetches[1:]:
            for r in changes.get(fetch, ()):
                assert (r.name_key in held) == (r.change != "added")
                held.pop(r.name_key, None)
                if r.change != "removed":
                    held[r.name_key] = (r.title, r.company)
            assert held == lists.get(fetch, {})


def test_sources_meet_their_newest_fetch(spark):
    source = "source_id long, name string, scrape_method string, event_date string, event_location string, speakers_url string, manual_csv_path string"
    sources = [
        (1, "One", None, "May", "Rome", "https://a.example/", None),
        (2, None, "html", "May", "Rome", "https://a.example", None),
        (3, "Stale", "html", "", "", "https://b.example", None),
        (4, "Other case", "html", "", "", "https://A.example", None),
        (5, "Roster", "manual_csv", "", "", "https://a.example", None),
    ]
    pages = [
        (1, "https://a.example", True, page(("Old Name", "", "")), day(1)),
        (2, "https://a.example//", True, page(("Ann Lee", "CEO", "Acme Group"), ("Bob Ray", "", "")), day(2)),
        (3, "https://b.example", True, page(("Old Name", "", "")), day(1)),
        (4, "https://b.example/", False, None, day(2)),
    ]
    got = attach_event_all_sources(spark.createDataFrame(sources, source), spark.createDataFrame(pages, SCHEMA)).collect()
    assert sorted((r.source_id, r.pos, r.first_name, r.event_name, r.website) for r in got) == [
        (1, 0, "Ann", "One", "https://www.acme.com"),
        (1, 1, "Bob", "One", ""),
        (2, 0, "Ann", "Unknown Event", "https://www.acme.com"),
        (2, 1, "Bob", "Unknown Event", ""),
    ]
