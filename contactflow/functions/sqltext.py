"""Text expressions for the DuckDB statements kept beside each job.

Each statement says what a job returns in plain SQL over the input tables;
tests run them in DuckDB and compare the rows with the Spark job's.
DuckDB's regular expressions are RE2, whose ``\\s`` is ASCII only, so Python's
``str.strip`` whitespace is spelled out as an explicit class here.
"""

from __future__ import annotations

# Python str.strip() whitespace: ASCII controls 9-13, 28-32, NEL, no-break
# space, ogham space, the U+2000 block of spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WS = (
    r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
NOT_WS = "[^" + WS[1:]


def nz(expr: str) -> str:
    return f"coalesce({expr}, '')"


def strip(expr: str) -> str:
    return f"regexp_replace({nz(expr)}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(expr: str) -> str:
    return f"regexp_replace({strip(expr)}, '{WS}+', ' ', 'g')"


def norm(expr: str) -> str:
    return f"lower({collapse(expr)})"


def blank(expr: str) -> str:
    return f"({strip(expr)} = '')"


def full_name(first: str, last: str) -> str:
    return f"({nz(first)} || ' ' || {nz(last)})"


def title_excluded(expr: str, keywords=("moderator", "emcee", "host")) -> str:
    """Whole-word keyword test with Unicode word characters (letters, digits, ``_``)."""
    alt = "|".join(keywords)
    return (
        f"coalesce(regexp_matches({expr}, "
        f"'(?i)(^|[^\\pL\\p{{Nd}}_])({alt})([^\\pL\\p{{Nd}}_]|$)'), false)"
    )


# Distinct staged speaker rows: rows equal in (run_id, ord) are copies.
DISTINCT_SPEAKERS = "(SELECT DISTINCT ON (run_id, ord) * FROM speaker_rows)"
