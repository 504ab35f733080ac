"""Order-aware building blocks: keep-first dedupes and first-N caps.

Row order is part of every answer, so each ordered relation carries an order
column (``ord``) and "first" always means "smallest ``ord``". ``distinct``
keeps an arbitrary one of equal rows and is only used where the dropped rows
are whole-row copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    Written as an aggregation of ``min(struct(order..., payload...))`` rather
    than a ranked window, so Spark combines map-side: a key that holds a third
    of all rows still sends at most one row per input partition through the
    shuffle. Null keys form one group. Returns ``order`` and ``payload``
    columns only.
    """
    named = []
    for i, k in enumerate(keys):
        named.append((F.col(k) if isinstance(k, str) else k).alias(f"_k{i}"))
    fields = list(dict.fromkeys([*order, *payload]))
    first = (
        df.select(*named, F.struct(*fields).alias("_row"))
        .groupBy(*[f"_k{i}" for i in range(len(named))])
        .agg(F.min("_row").alias("_row"))
    )
    return first.select("_row.*")


def cap_first_n(
    df: DataFrame,
    group: Sequence[str],
    n: int,
    order: str = "ord",
    copy_key: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows of each group; ``n <= 0`` keeps everything.

    ``copy_key`` names columns under which equal rows are whole-row copies
    that count once (e.g. ``run_id, ord`` of a table loaded twice). Copies
    share a ``dense_rank`` and are then folded by ``distinct``, which needs no
    second shuffle because the window's partitioning already groups them. The rank filter becomes a
    ``WindowGroupLimit`` that trims each group to ``n`` rows map-side, which
    bounds the work a hot group sends to one task.
    """
    if n <= 0:
        return df.distinct() if copy_key else df
    w = Window.partitionBy(*group).orderBy(F.col(order))
    rank = F.dense_rank() if copy_key else F.row_number()
    capped = df.withColumn("_rank", rank.over(w)).filter(F.col("_rank") <= n).drop("_rank")
    if copy_key:
        capped = capped.distinct()
    return capped


def distinct_rows(df: DataFrame, key: Sequence[str] = ("run_id", "ord")) -> DataFrame:
    """Fold rows loaded more than once; rows equal in ``key`` are whole-row copies.

    Because copies agree in every column, a plain ``distinct`` over the
    projected columns removes them. It plans as a hash aggregate with no
    aggregate buffers (map-side combine, no sort), where ``dropDuplicates`` on
    the key would keep the first of each string column and fall back to a
    sort-based aggregate. ``key`` documents which columns identify a row.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_rows needs the key columns {missing}")
    return df.distinct()


def nulls_to_empty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null text by ``""`` in the named columns, keeping column order."""
    cols = set(columns)
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
