"""Structured Streaming jobs: incremental cleaning, first-seen emails, page people.

Every job reads its input table as a file stream, keeps its progress in a
checkpoint under the session's shared checkpoint folder, and writes its output
idempotently: each micro-batch replaces exactly the partitions it owns
(dynamic partition overwrite), so a batch replayed after a failure or a
restart rewrites the same files instead of adding copies. The job functions
run the stream to the end of the available input (``availableNow``) and
return the output table read back, which equals the batch job's result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import sqltext as Q
from contactflow.functions import text as T
from contactflow.operators import contacts, pages
from contactflow.operators.keep import distinct_rows
from contactflow.schemas import CONTACT_COLUMNS

MAX_FILES_PER_BATCH = 64


def read_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file stream over a Parquet table stored as one file or as a folder of files.

    The file stream source watches folders; a table stored as a single file is
    watched through its parent folder, filtered to that file's name.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    The partitions replaced are ones this stream wrote itself for the same
    batch (or run) in an earlier attempt; all others are left untouched.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Incremental cleaning of enriched runs ----------------------------------------


def clean_new_runs(
    stream: DataFrame,
    stage_runs: DataFrame,
    out_path: str,
    staging_path: str,
    checkpoint: str,
    keywords: Sequence[str] = T.DEFAULT_EXCLUDED_TITLES,
    cap: int = 200,
) -> None:
    """Clean every enriched run that arrives on ``stream`` into ``out_path``.

    Rows of runs whose ``stage_runs`` entry says ``enriched`` are staged by
    batch, and the output is partitioned by the batch that brought a run's
    first rows, so the number of files follows the batches and not the runs.
    A batch cleans its new runs. When it adds rows to an earlier run, it cleans
    the runs of that run's partition again, from all their staged rows, and
    replaces the partition. A run split over several batches is therefore
    cleaned whole, and a replayed batch changes nothing.
    """
    enriched_runs = stage_runs.filter(F.col("stage") == "enriched").select("run_id").distinct()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(enriched_runs, "run_id", "left_semi").withColumn(
            "batch_id", F.lit(batch_id)
        )
        if rows.isEmpty():
            return
        _overwrite_partitions(rows, staging_path, ["batch_id"])
        staged = batch.sparkSession.read.parquet(staging_path)
        runs = staged.groupBy("run_id").agg(F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
        touched = [r.first_batch for r in runs.where(F.col("last_batch") == batch_id).select("first_batch").distinct().collect()]
        runs = runs.where(F.col("first_batch").isin(touched)).select("run_id", "first_batch")
        whole = staged.where(F.col("batch_id") >= min(touched)).join(runs, "run_id", "left_semi").drop("batch_id")
        cleaned = contacts.clean_contacts(distinct_rows(whole), keywords, cap)
        _overwrite_partitions(cleaned.join(runs, "run_id"), out_path, ["first_batch"])

    _run(stream.writeStream.foreachBatch(per_batch), checkpoint)


def ingest_new_runs(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the enriched table through the incremental cleaner; return the output."""
    work = work or tables.scratch_dir(spark, "ingest_new_runs")
    path = tables.table_path(root, "enriched_contacts")
    schema = spark.read.parquet(path).schema
    out = f"{work}/clean"
    clean_new_runs(
        read_stream(spark, path, schema),
        tables.load(spark, root, "stage_runs"),
        out,
        f"{work}/staging",
        f"{work}/checkpoint",
    )
    cleaned = _read_or_empty(spark, out, contacts.clean_contacts(spark.read.parquet(path).limit(0)))
    return cleaned.select("run_id", "ord", *CONTACT_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:  # the stream wrote nothing (no matching input)
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty
        raise


# First-seen emails ----------------------------------------------------------


def email_keys(history: DataFrame) -> DataFrame:
    """History rows with their email key; null and blank emails dropped."""
    return history.withColumn("email_key", F.lower(T.strip("email"))).filter(F.col("email_key") != "")


def first_seen_emails(stream: DataFrame, firsts_path: str, counts_path: str, checkpoint: str) -> None:
    """Emit each email key once, at its first arrival, and keep its running count.

    The first-arrival stream keeps one state entry per key (``dropDuplicates``)
    and appends to a Parquet sink, whose commit log makes each row appear once
    across restarts. The count stream is an update-mode aggregation whose
    batches replace their own partition, so the newest count per key is the
    total.
    """
    keyed = email_keys(stream)
    firsts = keyed.dropDuplicates(["email_key"]).select("email_key", "history_id", "campaign", "exported_at")
    _run(firsts.writeStream.format("parquet").option("path", firsts_path).outputMode("append"), f"{checkpoint}/firsts")

    counts = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("n_rows"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), counts_path, ["batch_id"])

    _run(counts.writeStream.outputMode("update").foreachBatch(per_batch), f"{checkpoint}/counts")


def first_seen_contacts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One row per email key ever exported, with its number of history rows."""
    work = work or tables.scratch_dir(spark, "first_seen_contacts")
    path = tables.table_path(root, "export_history")
    schema = spark.read.parquet(path).schema
    first_seen_emails(read_stream(spark, path, schema), f"{work}/firsts", f"{work}/counts", f"{work}/checkpoint")
    firsts = spark.read.parquet(f"{work}/firsts").select("email_key")
    counts = spark.read.parquet(f"{work}/counts").groupBy("email_key").agg(F.max("n_rows").alias("n_rows"))
    return firsts.join(counts, "email_key").select("email_key", F.col("n_rows").cast("bigint"))


def _first_of_each(rows: DataFrame) -> DataFrame:
    """Of each key and window, the row that arrived first."""
    first = F.min(F.struct("received_at", "exported_at", "history_id", "campaign")).alias("r")
    return rows.groupBy("email_key", "horizon_start").agg(first).select("email_key", "horizon_start", "r.*")


def first_seen_within(stream: DataFrame, out_path: str, checkpoint: str, days: int = 7) -> None:
    """Reduce each arriving batch to one row per email key and horizon.

    Horizons are fixed windows of ``days`` days of export time, and a row that
    was received more than that long after its export is too late. Both are
    properties of the row, so the result does not depend on how files fall into
    batches, and no state is kept: readers reduce the batches once more.
    """
    length = days * 86400
    exported = F.unix_timestamp(F.col("exported_at").cast("timestamp"))
    keyed = email_keys(stream).withColumn("horizon_start", F.timestamp_seconds(exported - F.pmod(exported, F.lit(length))))
    timely = keyed.filter(F.unix_timestamp(F.col("received_at").cast("timestamp")) - exported <= length)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(_first_of_each(batch).withColumn("batch_id", F.lit(batch_id)), out_path, ["batch_id"])

    _run(timely.writeStream.foreachBatch(per_batch), checkpoint)


def first_seen_within_horizon(spark: SparkSession, root: str, days: int = 7, work: str | None = None) -> DataFrame:
    """Stream the export history through the horizon dedupe; one row per email key and horizon."""
    work = work or tables.scratch_dir(spark, "first_seen_within_horizon")
    path = tables.table_path(root, "export_history")
    history = spark.read.parquet(path)
    out = f"{work}/out"
    first_seen_within(read_stream(spark, path, history.schema), out, f"{work}/checkpoint", days)
    empty = email_keys(history.limit(0)).withColumn("horizon_start", F.current_timestamp())
    return _first_of_each(_read_or_empty(spark, out, empty)).select(
        "email_key", "history_id", "campaign", "exported_at", "received_at", "horizon_start"
    )


# People of pages as they arrive ----------------------------------------------


def stream_people(stream: DataFrame, out_path: str, errors_path: str, checkpoint: str) -> None:
    """Extract people from each arriving batch of crawled pages.

    Pages are independent, so a batch is extracted alone with the batch
    extractor; its people and its failed pages replace the batch's own
    partitions of the two output tables.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # The page facts feed two outputs; keep them for the life of this
        # batch so each page is parsed once (a lost block is recomputed).
        facts = pages.page_facts(pages.spread_pages(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            people = pages.extract_people(facts).withColumn("batch_id", F.lit(batch_id))
            _overwrite_partitions(people, out_path, ["batch_id"])
            errors = pages.page_errors(facts).withColumn("batch_id", F.lit(batch_id))
            _overwrite_partitions(errors, errors_path, ["batch_id"])
        finally:
            facts.unpersist()

    _run(stream.writeStream.foreachBatch(per_batch), checkpoint)


def stream_page_people(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the crawled pages through the extractor; return all people found."""
    work = work or tables.scratch_dir(spark, "stream_page_people")
    path = tables.table_path(root, "crawled_pages")
    schema = spark.read.parquet(path).schema
    out = f"{work}/people"
    stream_people(read_stream(spark, path, schema), out, f"{work}/errors", f"{work}/checkpoint")
    empty = pages.extract_people(pages.page_facts(spark.read.parquet(path).limit(0)))
    return _read_or_empty(spark, out, empty).select(
        "fetch_id", "pos", "tier", "first_name", "last_name", "title", "company", "linkedin"
    )


# DuckDB SQL stating what each job returns, compared with the job in tests ----

CLEANED_ENRICHED_RUNS_SQL = contacts.EXPORT_CONTACTS_SQL.replace(
    "FROM enriched_contacts\n  WHERE NOT",
    "FROM enriched_contacts\n  WHERE run_id IN (SELECT run_id FROM stage_runs WHERE stage = 'enriched') AND NOT",
    1,
)

EMAIL_KEY_COUNTS_SQL = f"""
SELECT lower({Q.strip('email')}) AS email_key, count(*) AS n_rows
FROM export_history WHERE NOT {Q.blank('email')} GROUP BY 1
"""
