"""Catalog rules on hand-made events: date forms, search filters, shortlist, strict JSON."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contactflow.operators import catalog as C
from contactflow.operators.catalog import strict_json

D = dt.date


@pytest.mark.parametrize(
    "text,start,end,precision",
    [
        ("October 8, 2026", D(2026, 10, 8), D(2026, 10, 8), "day"),
        ("20th July 2026", D(2026, 7, 20), D(2026, 7, 20), "day"),
        ("February 1-3, 2027", D(2027, 2, 1), D(2027, 2, 3), "day"),
        ("20-24 July 2026", D(2026, 7, 20), D(2026, 7, 24), "day"),
        ("September 28 – October 1, 2026", D(2026, 9, 28), D(2026, 10, 1), "day"),
        ("Late July 2026", D(2026, 7, 1), D(2026, 7, 31), "month"),
        ("July 2026", D(2026, 7, 1), D(2026, 7, 31), "month"),
        ("February–March 2027", D(2027, 2, 1), D(2027, 3, 31), "month"),
        ("Q3/Q4 2026", D(2026, 7, 1), D(2026, 12, 31), "quarter"),
        ("Q3 2026", D(2026, 7, 1), D(2026, 9, 30), "quarter"),
        ("2027", D(2027, 1, 1), D(2027, 12, 31), "year"),
        ("Spring 2027", D(2027, 1, 1), D(2027, 12, 31), "year"),
        ("2026-2027", D(2026, 1, 1), D(2027, 12, 31), "year"),
        ("Winter 2026-2027", D(2026, 1, 1), D(2027, 12, 31), "year"),
        ("May 14–15, 2026 [PAST — plan for 2027]", D(2026, 5, 14), D(2026, 5, 15), "day"),
        ("Late September 2027 (TBC)", D(2027, 9, 1), D(2027, 9, 30), "month"),
        ("sometime soon", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ],
)
def test_parse_event_dates(spark, text, start, end, precision):
    df = spark.createDataFrame([(1, 0, text)], "snapshot_id bigint, position bigint, date string")
    r = C.parse_event_dates(df).first()
    assert (r.start_date, r.end_date, r.precision) == (start, end, precision)


EVENTS = [
    # Made-up catalog events for the filter tests.
    (0, "Alpha Allocators Summit", "October 8, 2026", "https://a.example/", "pensions and credit", ["Pensions"], None, None, "allocators"),
    (1, "Beta Webinar", "October 9, 2026", "https://b.example", "a webinar", None, None, None, None),
    (2, "Gamma Forum", "2029", "https://g.example", "family office forum", None, None, "Venture", None),
    (3, "Delta Days", "whenever", "", "allocators meet", None, ["credit"], None, None),
    (4, "Eps Meet", "whenever", "https://e.example", "allocators meet", None, None, None, None),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(
        [(1, p, n, d, w, desc, cats, tops, sector, aud) for p, n, d, w, desc, cats, tops, sector, aud in EVENTS],
        "snapshot_id bigint, position bigint, name string, date string, website_url string, "
        "description string, categories array<string>, topics array<string>, sector string, audience string",
    )


def _positions(df):
    return sorted(r.position for r in df.collect())


def test_filter_catalog(events):
    assert _positions(C.filter_catalog(events)) == [0, 1, 2, 3, 4]
    assert _positions(C.filter_catalog(events, excluded=["WEBINAR"])) == [0, 2, 3, 4]
    assert _positions(C.filter_catalog(events, audiences=["allocators"])) == [0, 3, 4]
    assert _positions(C.filter_catalog(events, sectors=["venture"])) == [2]
    assert _positions(C.filter_catalog(events, month_window=("2026-10", "2026-12"))) == [0, 1, 3, 4]
    assert _positions(C.filter_catalog(events, require_website=True)) == [0, 1, 2, 4]
    flagged = {r.position: r.date_unparsed for r in C.filter_catalog(events).collect()}
    assert flagged == {0: False, 1: False, 2: False, 3: True, 4: True}


def test_shortlist(events):
    got = [(r.position, r.rank, r.hits) for r in C.shortlist_events(events, ["allocators", "credit", "meet"], 3).orderBy("rank").collect()]
    assert got == [(3, 1, 3), (0, 2, 2), (4, 3, 2)]


def test_strict_json(spark):
    texts = ['{"a": 1}', "{'a': 1}", '{"a": 1} trailing', '{"a": 1, "a": 2}', '[1, 2]', '{"a": 1,}', "[1] [2]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(strict_json(F.col("t")).isNotNull().alias("ok")).collect()]
    assert got == [True, False, False, False, True, False, False]


def test_text_after_a_document_is_not_json(spark):
    texts = ['{"a":1}', '[1,2]', '{"a":1}] junk', '[{"name":"A"}]]', '{"a":1},2', '{"a":1},2] junk', "", "{'a':1}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(C.strict_json(F.col("t")).isNotNull()).collect()] == [True, True] + [False] * 6
