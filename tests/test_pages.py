"""People extraction from hand-made pages.

All pages, names and links below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gc

import pyarrow as pa
import pytest
from contactflow.operators import pages as P

CARDS = """<html><body><nav>Home <a href="/x">Menu</a></nav>
<div class="speaker-card"><h3>Ada  Quill</h3><p class="title">Chief Investment Officer</p>
<span class="company">Birch &amp; Vale</span><a href="https://www.linkedin.com/in/ada-q">in</a></div>
<div class="speaker-card"><p>No name here</p></div>
<div class="speaker-card"><strong>Bram Olsen</strong><span class="role">Partner</span></div>
<script>var s = "</p><h3>Not A Person</h3>";</script>
<footer>All rights reserved</footer></body></html>"""

AGENDA = """<html><body>
<div class="session"><h4>Opening Keynote</h4>
<a href="https://example.example/LINKEDIN.com/in/x">Upper Link</a>
<a href="https://example.example/linkedin.com/in/cleo-m">Cleo Marsh</a>
<span class="panelist">Dev Rao</span></div>
<div class="session"><strong>Panel</strong><span class="speaker-name"> Emi  Sato </span></div>
</body></html>"""

JSONLD = """<html><head>
<script type="application/ld+json">{"@graph": [{"@type": "Person", "name": " Hana Lind ",
 "jobTitle": "CEO", "worksFor": {"name": "Lind Capital"},
 "sameAs": ["https://x.example/a", "https://x.example/linkedin.com/in/hana"]},
 {"@type": ["Thing", "Person"], "name": "hana lind"}, 7,
 {"@type": "Person", "name": "View More"},
 {"@type": "Person", "name": "Omar Said", "worksFor": "Said LLC", "sameAs": "https://x.example/linkedin.com/in/omar"}]}</script>
<script type="application/ld+json">{broken</script>
</head><body><p>x</p></body></html>"""

TABLE = """<html><body><table>
<tr><th>Full Name</th><th>Role</th><th>Company</th></tr>
<tr><td>Ines Duarte</td><td>Director</td><td>Duarte Partners</td></tr>
<tr><td>ines duarte</td><td>Again</td><td>X</td></tr>
<tr><td>Jon Park</td></tr>
<tr><td>SPEAKERS LIST</td><td>x</td><td>y</td></tr>
</table></body></html>"""

TEXT_PAGE_CONTENT = """**Kira Holm** speaker
Managing Director | Holm Capital

## Liam Berg
Head of Research, Berg Advisors
"""

INLINE_CONTENT = "Speakers: Mara Voss, Chief Executive Officer, Voss Group. Also Pia Lund | Analyst"


def _pages(spark, rows):
    ts = dt.datetime(2026, 1, 1)
    data = [(i, f"https://e.example/{i}", True, html, content, ts) for i, html, content in rows]
    return spark.createDataFrame(
        data, "fetch_id bigint, url string, ok boolean, html string, content string, fetched_at timestamp"
    )


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        (1, CARDS, None),
        (2, AGENDA, None),
        (3, JSONLD, None),
        (4, TABLE, None),
        (5, "<html><body><p>t</p></body></html>", TEXT_PAGE_CONTENT),
        (6, "<html><body><p>t</p></body></html>", INLINE_CONTENT),
        (7, "<div><p>unclosed <b>tags<div>& stray &amp; entity", None),
    ]
    return P.page_facts(_pages(spark, rows)).cache()


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("fetch_id", "pos").collect()]


def test_speaker_cards(facts):
    got = _rows(P.speaker_cards(facts), "fetch_id", "pos", "first_name", "last_name", "title", "company", "linkedin")
    assert got == [
        (1, 0, "Ada", "Quill", "Chief Investment Officer", "Birch & Vale", "https://www.linkedin.com/in/ada-q"),
        (1, 2, "Bram", "Olsen", "Partner", "", ""),
    ]


def test_page_text_skips_hidden_elements(facts):
    text = {r.fetch_id: r.text for r in P.page_text(facts).collect()}
    assert text[1].splitlines()[0] == "Ada  Quill"
    assert "Menu" not in text[1] and "All rights" not in text[1] and "Not A Person" not in text[1]
    assert text[5] == TEXT_PAGE_CONTENT
    assert 7 in text


def test_agenda_speakers(facts):
    got = _rows(P.agenda_speakers(facts), "fetch_id", "pos", "first_name", "last_name", "talk_title", "linkedin")
    assert got == [
        (2, 0, "Cleo", "Marsh", "Opening Keynote", "https://example.example/linkedin.com/in/cleo-m"),
        (2, 1, "Dev", "Rao", "Opening Keynote", ""),
        (2, 2, "Emi", "Sato", "Panel", ""),
    ]


def test_jsonld_people(facts):
    got = _rows(P.jsonld_people(facts), "fetch_id", "pos", "first_name", "last_name", "title", "company", "linkedin")
    assert got == [
        (3, 0, "Hana", "Lind", "CEO", "Lind Capital", "https://x.example/linkedin.com/in/hana"),
        (3, 1, "Omar", "Said", "", "", ""),
    ]


def test_table_people(facts):
    got = _rows(P.table_people(facts), "fetch_id", "pos", "first_name", "last_name", "title", "company")
    assert got == [(4, 0, "Ines", "Duarte", "Director", "Duarte Partners"), (4, 1, "Jon", "Park", "", "")]


def test_markdown_and_inline_people(facts):
    md = _rows(P.markdown_people(facts), "fetch_id", "pos", "first_name", "last_name", "title", "company")
    assert md == [
        (5, 0, "Kira", "Holm", "Managing Director", "Holm Capital"),
        (5, 1, "Liam", "Berg", "Head of Research", "Berg Advisors"),
    ]
    inline = _rows(P.inline_people(facts), "fetch_id", "first_name", "last_name", "title")
    assert (6, "Mara", "Voss", "Chief Executive Officer") in inline
    assert all(r[0] == 6 for r in inline)


def test_extract_people_takes_first_tier_with_people(facts):
    tiers = {r.fetch_id: r.tier for r in P.extract_people(facts).select("fetch_id", "tier").distinct().collect()}
    assert tiers[3] == "jsonld"
    assert tiers[4] == "tables"
    assert tiers[5] == "text"
    assert tiers[6] == "text"


def test_broken_markup_does_not_fail(facts):
    assert P.extract_people(facts).filter("fetch_id = 7").count() == 0


PROFILES = """<html><body>
<div class="team-member"><h4>Nora  Vik</h4><p>Managing Partner</p><p>Vik Capital</p>
<a href="https://x.example/LinkedIn.com/in/nora">profile</a></div>
<div class="team-member"><h4>Omar Haddad</h4><p>Head of Research, Haddad Advisors</p></div>
<div class="team-member"><b>Pia Lund</b><p>Analyst at Lund Fund</p></div>
<div class="team-member"><p>No heading in this card at all</p></div>
</body></html>"""


@pytest.fixture(scope="module")
def profile_facts(spark):
    ts = dt.datetime(2026, 1, 1)
    data = [
        (21, "https://e.example/sponsors", True, PROFILES, None, ts),
        (22, "https://e.example/speakers/", True, AGENDA, None, ts),
        (23, "https://e.example", True, JSONLD, None, ts),
    ]
    df = spark.createDataFrame(
        data, "fetch_id bigint, url string, ok boolean, html string, content string, fetched_at timestamp"
    )
    return P.page_facts(df).cache()


def test_profile_cards(profile_facts):
    got = _rows(P.profile_cards(profile_facts), "fetch_id", "pos", "first_name", "last_name", "title", "company", "linkedin")
    assert got == [
        # The name line keeps its double space, so it is not equal to the
        # collapsed name and is read as the first detail line (the company).
        (21, 0, "Nora", "Vik", "Managing Partner", "Nora  Vik", "https://x.example/LinkedIn.com/in/nora"),
        (21, 1, "Omar", "Haddad", "Head of Research", "Haddad Advisors", ""),
        (21, 2, "Pia", "Lund", "Analyst", "Lund Fund", ""),
    ]


def test_pick_profile_links(profile_facts):
    got = {r.fetch_id: (r.link, r.link_any_case) for r in P.pick_profile_links(profile_facts).collect()}
    assert got[21] == ("", "https://x.example/LinkedIn.com/in/nora")
    assert got[22] == ("https://example.example/linkedin.com/in/cleo-m", "https://example.example/LINKEDIN.com/in/x")
    assert got[23] == ("", "")


def test_to_speakers_categories(profile_facts):
    rows = P.to_speakers(P.extract_people(profile_facts, keep_url=True)).collect()
    cats = {r.fetch_id: r.category for r in rows}
    assert cats == {21: "sponsor", 23: "speaker"}
    assert {r.source_url for r in rows if r.fetch_id == 21} == {"https://e.example/sponsors"}


def test_long_name_lists_and_odd_markup(spark):
    # Made-up pages: 20,000 names in a row, stray "<", scripts in comments and without quotes.
    names = "\n".join(["Ada Quill"] * 20000)
    person = '{"@type": "Person", "name": "%s"}'
    scripts = f"<!-- <script type='application/ld+json'>{person % 'Not Here'}</script> --><script type=application/ld+json>{person % 'Jo Vale'}</script>"
    rows = [
        (1, "<p>x</p>", "# Our Speakers\n" + names),
        (2, "<p>x</p>", names + "\n\nThen: Ivo Lund, Partner, Oak Fund"),
        (3, "<p>AUM < 5bn fund</p><template>T</template>", None),
        (4, scripts, None),
    ]
    facts = P.page_facts(_pages(spark, rows)).cache()
    assert P.page_errors(facts).count() == 0
    assert [(r.fetch_id, r.last_name, r.company) for r in P.inline_people(facts).collect()] == [(2, "Lund", "Oak Fund")]
    assert {r.fetch_id: r.text for r in P.page_text(facts).collect()}[3] == "AUM < 5bn fund\nT"
    assert [r.last_name for r in P.jsonld_people(facts).collect()] == ["Vale"]


def test_facts_leave_the_worker_in_small_groups():
    n = 3 * P.PAGES_AT_ONCE + 1
    whole = pa.RecordBatch.from_pydict({"fetch_id": list(range(n)), "url": ["u"] * n, "html": ["<p>x</p>"] * n, "content": [None] * n})
    groups = list(P._facts_batches(iter([whole])))
    assert max(g.num_rows for g in groups) == P.PAGES_AT_ONCE
    assert [i for g in groups for i in g.column("fetch_id").to_pylist()] == list(range(n))
