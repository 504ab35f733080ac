"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df):
    return [tuple(_norm_value(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm_value(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_side, duck_side, limit=5):
    """``None`` when equal as multisets, else a short description of the difference."""
    a, b = Counter(spark_side), Counter(duck_side)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {len(spark_side)} rows, sql {len(duck_side)} rows; "
        f"only in spark: {only_a}; only in sql: {only_b}"
    )
