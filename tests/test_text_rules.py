"""Name, title, role and website rules on hand-made values.

All names, titles and companies below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contactflow.functions import text as T


def _eval(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_valid_names(spark):
    names = ["Élan O'Marr", "Łucja Quill", "Ada QUILL", "ada Quill", "Ada", "Read More", "Ada Quill 2nd", "Ada Quill"]
    assert _eval(spark, T.valid_name, names) == [True, False, False, False, False, False, False, True]
    more = ["Dr. Ada Quill", "Ada Quill CFA", "Latest News", "Read More Here", "Ada B C D E F", "Ada B C D E F G"]
    assert _eval(spark, T.valid_name, more) == [True, True, True, True, True, False]


def test_guess_websites(spark):
    got = _eval(
        spark,
        T.guess_website,
        ["Example Capital Partners", "Birch & Vale, Inc.", "Café Holdings", "Capital Group", "Oak Advisers", None],
    )
    assert got == [
        "https://www.example.com",
        "https://www.birchvale.com",
        "https://www.caf.com",
        "",
        "https://www.oakadvisers.com",
        "",
    ]


def test_excluded_titles_are_whole_words(spark):
    titles = ["Co-Host", "Panel Moderator", "Session MODERATOR", "Head of Hosting", "Ghostwriter", "éhost", "host_x", None]
    got = _eval(spark, lambda c: T.title_excluded(c, T.DEFAULT_EXCLUDED_TITLES), titles)
    assert got == [True, True, True, False, False, False, False, False]


def test_no_keywords_excludes_nothing(spark):
    assert _eval(spark, lambda c: T.title_excluded(c, ["", "  "]), ["host"]) == [False]


@pytest.mark.parametrize(
    "lines,expected",
    [
        (["CFO | Birch Capital"], ("CFO", "Birch Capital")),
        (["Director, Oak Partners"], ("Director", "Oak Partners")),
        (["Oak, Inc"], ("", "Oak, Inc")),
        (["Analyst at Pine Fund"], ("Analyst", "Pine Fund")),
        (["Factory Works"], ("Factory Works", "")),
        (["Pine Fund", "Partner"], ("Partner", "Pine Fund")),
        (["**Head** of (Deals)", "x"], ("Head of Deals", "")),
        (["CEO | Acme | London"], ("CEO", "Acme | London")),
        (["Partner, Acme, LLC"], ("Partner", "Acme, LLC")),
        (["Acme, Inc", "Director"], ("Director", "Acme, Inc")),
        (["Acme", "Engineer at Birch"], ("Engineer", "Birch")),
        (["Engineer at Acme, Inc"], ("", "Engineer at Acme, Inc")),
        (["VP", "Acme"], ("", "Acme")),
        (["a", "b", "c", "d", "e", "Director"], ("", "")),
    ],
)
def test_parse_roles(spark, lines, expected):
    df = spark.createDataFrame([(lines,)], "lines array<string>")
    r = df.select(T.parse_roles(F.col("lines")).alias("r")).first().r
    assert (r.title, r.company) == expected


def test_strip_handles_unicode_blanks(spark):
    got = _eval(spark, T.strip, ["  Ada ", "\x1cA\x1f", None])
    assert got == ["Ada", "A", ""]
