"""Table access and session-level settings shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Input tables of the contact jobs; each is one Parquet file or folder named
# ``<table>.parquet`` under a root folder.
TABLES = (
    "stage_runs",
    "speaker_rows",
    "enriched_contacts",
    "directory_people",
    "org_domains",
    "source_events",
    "roster_files",
    "catalog_snapshots",
    "discovery_responses",
    "event_picks",
    "crawled_pages",
    "export_history",
    "source_pages",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's shared checkpoint directory.

    The cluster names a shared folder in ``spark.checkpoint.dir``; jobs write
    checkpoints, stream progress and staged tables below it so that the data
    survives the loss of any executor. A new sub-folder is taken per call so
    that concurrent jobs never share state by accident.
    """
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` wins; then a folder the context already uses.
    When neither is set, a ``local`` session uses a folder under the SQL
    warehouse directory; on a cluster the executors would not share it, so that
    is an error.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def stage_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table of its own and return the rows read back.

    The table lies under ``path``, or in a fresh folder of the session's shared
    checkpoint folder; an existing table is an error, never replaced.
    """
    place = f"{path.rstrip('/')}/{name}" if path else scratch_dir(df.sparkSession, name)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint and return the checkpointed frame.

    A reliable checkpoint writes its data in a second pass after the first
    job; the rows are kept (memory, spilling to disk) for the length of this
    call so that the second pass reads them instead of recomputing the whole
    plan. The result reads from the shared checkpoint folder, cut from its
    lineage, so later stages survive the loss of any executor.
    """
    checkpoint_base(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
