"""Intermediate tables of the corpus operators, kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contactflow.tables import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The result no longer depends on shuffle files or on the plan that made it,
    so losing an executor repeats no earlier work, and a table used several
    times is computed once.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
