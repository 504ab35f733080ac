"""Column expressions for text keys, names, job titles and websites.

Everything here builds JVM-side Spark expressions (no Python UDF), so it stays
inside whole-stage code generation. Regular expressions use the ``(?U)`` flag so
that ``\\s``, ``\\w`` and ``\\b`` follow Unicode the way Python's ``re`` does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() whitespace: Unicode White_Space plus the four
# information separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)\A{WS}+|{WS}+\z"
_WS_RUN_RE = rf"(?U){WS}+"

# Words that make a text line look like a job title (matched as lowercase
# substrings, so "cto" is found inside "factory").
TITLE_KEYWORDS = (
    "ceo", "cfo", "coo", "cto", "cio", "cmo", "cso", "cpo",
    "president", "vice president", "vp", "evp", "svp", "avp",
    "director", "managing director", "md", "executive director",
    "partner", "general partner", "managing partner", "senior partner",
    "founder", "co-founder", "co founder",
    "head", "chief", "principal",
    "manager", "senior manager", "associate",
    "analyst", "associate director",
    "chairman", "chairwoman", "board member", "trustee",
    "professor", "dr", "doctor",
)

# Lowercased page phrases that look like names but are navigation text.
NOT_NAMES = (
    "view more", "read more", "learn more", "see more", "click here",
    "sign up", "register now", "book now", "get tickets", "join now",
    "find out", "contact us", "our team", "meet our", "about us",
    "privacy policy", "terms of", "cookie policy", "all rights",
)

# Corporate words removed, as whole words in any case, before a company
# name becomes a website slug.
CORPORATE_WORDS_RE = (
    r"(?iU)\b(LLC|LP|Inc\.?|Corp\.?|Group|Capital|Partners|Management|"
    r"Advisors?|Investments?|Fund|Asset|Holdings?)\b"
)

# Default title keywords that exclude a contact (hosts and moderators).
DEFAULT_EXCLUDED_TITLES = ("moderator", "emcee", "host")

# Default industry terms of the optional industry filter.
DEFAULT_INDUSTRIES = (
    "financial services", "investment management", "venture capital",
    "private equity", "capital markets", "asset management", "hedge fund",
    "wealth management",
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c: Column | str) -> Column:
    """Null text as the empty string."""
    return F.coalesce(col_of(c), F.lit(""))


def strip(c: Column | str) -> Column:
    """Python-style strip of Unicode whitespace; null becomes ``""``."""
    return F.regexp_replace(nz(c), _STRIP_RE, "")


def collapse(c: Column | str) -> Column:
    """Strip, then turn each inner whitespace run into one space."""
    return F.regexp_replace(strip(c), _WS_RUN_RE, " ")


def norm(c: Column | str) -> Column:
    """Key form of a text: stripped, inner whitespace collapsed, lowercased."""
    return F.lower(collapse(c))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    return strip(c) == F.lit("")


def split_words(c: Column | str) -> Column:
    """Whitespace-separated words of a stripped, non-empty text."""
    return F.split(col_of(c), _WS_RUN_RE)


def first_word(c: Column | str) -> Column:
    """Text before the first whitespace run of a stripped text."""
    return F.regexp_extract(col_of(c), rf"(?U)\A((?:(?!{WS}).)*)", 1)


def rest_kept(c: Column | str) -> Column:
    """Text after the first whitespace run, inner spacing kept as is."""
    return F.regexp_extract(col_of(c), rf"(?sU)\A(?:(?!{WS}).)*{WS}+(.*)\z", 1)


def rest_collapsed(c: Column | str) -> Column:
    """Remaining words after the first, joined by single spaces."""
    return F.regexp_replace(rest_kept(c), _WS_RUN_RE, " ")


def valid_name(name: Column | str) -> Column:
    """The six plausibility rules for a person's full name.

    2 to 6 words, no digit, an uppercase first character, not a navigation
    phrase, no all-caps word longer than 4 characters, and a first word made
    of Latin letters, apostrophes, hyphens and dots only.
    """
    n = strip(name)
    words = split_words(n)
    digits = r"[\p{Nd}²³¹⁰-⁹₀-₉]"
    shouting = F.exists(
        words, lambda w: (F.length(w) > 4) & (F.upper(w) == w) & (F.lower(w) != w)
    )
    return (
        (n != "")
        & (F.size(words) >= 2)
        & (F.size(words) <= 6)
        & ~n.rlike(digits)
        & n.rlike(r"\A\p{Lu}")
        & ~F.lower(n).isin(*NOT_NAMES)
        & ~shouting
        & F.element_at(words, 1).rlike(r"\A[A-Za-zÀ-ÿ'\-.]+\z")
    )


def _keywords_array(keywords: Iterable[str]) -> Column:
    return F.array(*[F.lit(k) for k in keywords])


def holds_title_keyword(c: Column, keywords: Iterable[str] = TITLE_KEYWORDS) -> Column:
    """Lowercased text contains any title keyword as a substring."""
    low = F.lower(c)
    return F.exists(_keywords_array(keywords), lambda k: F.contains(low, k))


def parse_roles(lines: Column) -> Column:
    """Job title and company from up to five detail lines.

    Returns ``struct<title, company>``. Each of the first five lines loses
    ``* _ [ ] ( )`` and outer blanks; lines under 3 or over 200 characters are
    skipped. The first rule that fits applies: a ``|`` splits into title and
    company (filling whichever is empty); a comma with a title keyword on its
    left sets both; a comma line otherwise fills an empty company; `` at ``
    sets both; a keyword line is the title; any other line fills an empty
    company. Both fields are cut to 150 characters.
    """
    cleaned = F.transform(
        F.slice(lines, 1, 5), lambda l: strip(F.regexp_replace(l, r"[*_\[\]()]+", ""))
    )
    empty = F.struct(F.lit("").alias("title"), F.lit("").alias("company"))

    def step(acc: Column, line: Column) -> Column:
        t, co = acc["title"], acc["company"]
        bar = F.split(line, r"\|", 2)
        comma = F.split(line, ",", 2)
        at = F.split(line, r"(?iU)\s+at\s+", 2)
        no_title = t == F.lit("")

        def mk(title: Column, company: Column) -> Column:
            return F.struct(title.alias("title"), company.alias("company"))

        left_comma = strip(F.element_at(comma, 1))
        return (
            F.when((F.length(line) < 3) | (F.length(line) > 200), acc)
            .when(
                F.contains(line, F.lit("|")),
                mk(
                    F.when(no_title, strip(F.element_at(bar, 1))).otherwise(t),
                    F.when(co == "", strip(F.get(bar, 1))).otherwise(co),
                ),
            )
            .when(
                F.contains(line, F.lit(",")) & no_title,
                F.when(
                    holds_title_keyword(left_comma),
                    mk(left_comma, strip(F.get(comma, 1))),
                ).otherwise(mk(t, F.when(co == "", line).otherwise(co))),
            )
            .when(
                line.rlike(r"(?iU)\s+at\s+") & no_title,
                mk(strip(F.element_at(at, 1)), strip(F.get(at, 1))),
            )
            .when(no_title & holds_title_keyword(line), mk(line, co))
            .when(co == "", mk(t, line))
            .otherwise(acc)
        )

    return F.aggregate(
        cleaned,
        empty,
        step,
        lambda acc: F.struct(
            F.substring(acc["title"], 1, 150).alias("title"),
            F.substring(acc["company"], 1, 150).alias("company"),
        ),
    )


def guess_website(company: Column | str) -> Column:
    """``https://www.<slug>.com`` from a company name, ``""`` for an empty slug.

    Corporate words are removed as whole words in any case, the rest is
    lowercased and only ``a-z`` and ``0-9`` are kept.
    """
    slug = F.regexp_replace(
        F.lower(F.regexp_replace(nz(company), CORPORATE_WORDS_RE, "")), "[^a-z0-9]", ""
    )
    return F.when(slug == "", F.lit("")).otherwise(
        F.concat(F.lit("https://www."), slug, F.lit(".com"))
    )


def keyword_pattern(keywords: Iterable[str]) -> str | None:
    """One case-insensitive whole-word alternation over literal keywords.

    Word characters are Unicode letters, decimal digits and ``_``. Keywords
    are stripped and lowercased; blank ones are ignored. Returns ``None`` when
    no keyword remains (nothing is excluded).
    """
    kws = [k.strip().lower() for k in (keywords or []) if k and k.strip()]
    if not kws:
        return None
    return (
        r"(?iu)(?<![\p{L}\p{Nd}_])(?:"
        + "|".join(re.escape(k) for k in kws)
        + r")(?![\p{L}\p{Nd}_])"
    )


def title_excluded(title: Column | str, keywords: Iterable[str]) -> Column:
    """Title holds an excluded keyword as a whole word; null titles never do."""
    pat = keyword_pattern(keywords)
    if pat is None:
        return F.lit(False)
    return F.coalesce(col_of(title).rlike(pat), F.lit(False))


def profile_link(links: Column, ignore_case: bool = False) -> Column:
    """First link containing ``linkedin.com/in/``, else ``""``."""
    needle = "linkedin.com/in/"
    if ignore_case:
        hit = F.filter(links, lambda u: F.contains(F.lower(u), F.lit(needle)))
    else:
        hit = F.filter(links, lambda u: F.contains(u, F.lit(needle)))
    return F.coalesce(F.get(hit, 0), F.lit(""))
