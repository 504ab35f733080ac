"""Free-text event dates to a start date, an end date and a precision.

Catalog dates are written by hand ("October 8, 2026", "20-24 July 2026",
"Q3/Q4 2026", "Late July 2026 (TBC)"). The parser is a chain of anchored
regular expressions over a normalised string, built from Spark expressions
only. Unrecognised text yields nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions import text as T

# English month names, January first.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

_M = "(" + "|".join(MONTHS) + ")"
_ORD = r"(?:st|nd|rd|th)?"
_D = r"(\d{1,2})"
_Y = r"(\d{4})"

# Anchored forms over the normalised text (lowercase, single spaces, dashes
# as "-" without surrounding spaces, notes removed).
DAY_MDY = rf"^{_M} {_D}{_ORD},? {_Y}$"  # october 8, 2026
DAY_DMY = rf"^{_D}{_ORD} {_M},? {_Y}$"  # 20th july 2026
RANGE_MDDY = rf"^{_M} {_D}{_ORD}-{_D}{_ORD},? {_Y}$"  # february 1-3, 2027
RANGE_DDMY = rf"^{_D}{_ORD}-{_D}{_ORD} {_M},? {_Y}$"  # 20-24 july 2026
RANGE_MDMDY = rf"^{_M} {_D}{_ORD}-{_M} {_D}{_ORD},? {_Y}$"  # september 28-october 1, 2026
MONTH_MY = rf"^(?:(?:early|mid|late) )?{_M},? {_Y}$"  # late july 2026
MONTHS_MMY = rf"^{_M}-{_M},? {_Y}$"  # february-march 2027
QUARTERS = rf"^q([1-4])(?:/q([1-4]))? {_Y}$"  # q3/q4 2026
YEAR = rf"^(?:(?:spring|summer|fall|autumn|winter) )?{_Y}$"  # spring 2027
YEARS = rf"^(?:(?:spring|summer|fall|autumn|winter) )?{_Y}-{_Y}$"  # winter 2026-2027


def _month_no(c: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), c).cast("int")


def _date(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(
        F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int")),
        "yyyy-MM-dd",
    )


def normalise(raw: Column) -> Column:
    """Drop bracketed and parenthesised notes, unify dashes and spacing, lowercase."""
    s = F.regexp_replace(T.nz(raw), r"\[[^\]]*\]|\([^)]*\)", " ")
    s = F.regexp_replace(s, r"(?U)\s*[-–—]\s*", "-")
    return F.lower(T.collapse(s))


def add_event_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``start_date``, ``end_date`` and ``precision`` parsed from ``date_col``.

    Date texts repeat heavily (a catalog lists the same events many times),
    so the distinct texts are parsed once and joined back; that also keeps
    the parsing code in its own small stage. A range across a year end
    written with one year ("December 17 - January 1, 2027") starts in the
    previous year.
    """
    texts = df.select(F.col(date_col).alias("_date_text")).distinct()
    staged = texts.withColumn("_date_norm", normalise(F.col("_date_text")))
    s = F.col("_date_norm")

    def g(p: str, i: int) -> Column:
        return F.regexp_extract(s, p, i)

    def gi(p: str, i: int) -> Column:
        return g(p, i).try_cast("int")

    def one(y: Column, m: Column, d: Column) -> tuple[Column, Column]:
        return _date(y, m, d), _date(y, m, d)

    def first_of(y: Column, m: Column) -> Column:
        return _date(y, m, F.lit(1))

    def last_of(y: Column, m: Column) -> Column:
        return F.last_day(first_of(y, m))

    cases: list[tuple[str, tuple[Column, Column], str]] = [
        (DAY_MDY, one(gi(DAY_MDY, 3), _month_no(g(DAY_MDY, 1)), gi(DAY_MDY, 2)), "day"),
        (DAY_DMY, one(gi(DAY_DMY, 3), _month_no(g(DAY_DMY, 2)), gi(DAY_DMY, 1)), "day"),
        (
            RANGE_MDDY,
            (
                _date(gi(RANGE_MDDY, 4), _month_no(g(RANGE_MDDY, 1)), gi(RANGE_MDDY, 2)),
                _date(gi(RANGE_MDDY, 4), _month_no(g(RANGE_MDDY, 1)), gi(RANGE_MDDY, 3)),
            ),
            "day",
        ),
        (
            RANGE_DDMY,
            (
                _date(gi(RANGE_DDMY, 4), _month_no(g(RANGE_DDMY, 3)), gi(RANGE_DDMY, 1)),
                _date(gi(RANGE_DDMY, 4), _month_no(g(RANGE_DDMY, 3)), gi(RANGE_DDMY, 2)),
            ),
            "day",
        ),
        (
            RANGE_MDMDY,
            (
                _date(
                    gi(RANGE_MDMDY, 5)
                    - F.when(_month_no(g(RANGE_MDMDY, 1)) > _month_no(g(RANGE_MDMDY, 3)), 1).otherwise(0),
                    _month_no(g(RANGE_MDMDY, 1)),
                    gi(RANGE_MDMDY, 2),
                ),
                _date(gi(RANGE_MDMDY, 5), _month_no(g(RANGE_MDMDY, 3)), gi(RANGE_MDMDY, 4)),
            ),
            "day",
        ),
        (
            MONTH_MY,
            (
                first_of(gi(MONTH_MY, 2), _month_no(g(MONTH_MY, 1))),
                last_of(gi(MONTH_MY, 2), _month_no(g(MONTH_MY, 1))),
            ),
            "month",
        ),
        (
            MONTHS_MMY,
            (
                first_of(
                    gi(MONTHS_MMY, 3)
                    - F.when(_month_no(g(MONTHS_MMY, 1)) > _month_no(g(MONTHS_MMY, 2)), 1).otherwise(0),
                    _month_no(g(MONTHS_MMY, 1)),
                ),
                last_of(gi(MONTHS_MMY, 3), _month_no(g(MONTHS_MMY, 2))),
            ),
            "month",
        ),
        (
            QUARTERS,
            (
                first_of(gi(QUARTERS, 3), gi(QUARTERS, 1) * 3 - 2),
                last_of(
                    gi(QUARTERS, 3),
                    F.coalesce(F.nullif(gi(QUARTERS, 2), F.lit(0)), gi(QUARTERS, 1)) * 3,
                ),
            ),
            "quarter",
        ),
        (YEAR, (first_of(gi(YEAR, 1), F.lit(1)), last_of(gi(YEAR, 1), F.lit(12))), "year"),
        (YEARS, (first_of(gi(YEARS, 1), F.lit(1)), last_of(gi(YEARS, 2), F.lit(12))), "year"),
    ]
    start = end = prec = None
    for pat, (st, en), p in cases:
        cond = s.rlike(pat)
        if start is None:
            start, end, prec = F.when(cond, st), F.when(cond, en), F.when(cond, F.lit(p))
        else:
            start, end, prec = start.when(cond, st), end.when(cond, en), prec.when(cond, F.lit(p))
    raw = staged.withColumns({"_start": start, "_end": end, "_prec": prec}).drop("_date_norm")
    ok = F.col("_start").isNotNull() & F.col("_end").isNotNull()
    parsed = raw.select(
        "_date_text",
        F.when(ok, F.col("_start")).alias("start_date"),
        F.when(ok, F.col("_end")).alias("end_date"),
        F.when(ok, F.col("_prec")).alias("precision"),
    )
    joined = df.join(parsed, df[date_col].eqNullSafe(parsed["_date_text"]), "left")
    return joined.drop("_date_text")
