"""Files under exact names, written by Spark and moved into place once all are complete."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# CSV dialect of all exported files: double-quote quoting with doubled quotes,
# cells written as they are (no trimming), null and empty both as an empty cell.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


MOVES_AT_ONCE = 32  # files put in place side by side


def file_name_of(text: F.Column | str) -> F.Column:
    """A CSV file name of its own for each text: percent-encoded, long ones shortened and told apart by a digest."""
    encoded = F.url_encode(text)
    short = F.concat(F.substring(encoded, 1, 120), F.lit("-"), F.substring(F.sha2(encoded, 256), 1, 24))
    return F.concat(F.when(F.length(encoded) > 150, short).otherwise(encoded), F.lit(".csv"))


def write_csv_files(rows: DataFrame, path: str, name: str, order: Sequence[str], columns: Sequence[str]) -> None:
    """Write one CSV file for each value of ``name`` straight under ``path``, its lines in the given order.

    Spark writes all files to a new folder under ``path`` first. Only when
    every one is complete does each take its place, replacing a file of the
    same name at once; a run that fails leaves the old files as they were.
    Files whose name no longer occurs are left alone. A file has one writer,
    which streams its sorted lines. Names must be valid for Hadoop, so without ``/`` and ``:``.
    """
    spark = rows.sparkSession
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    fresh = hadoop.Path(target, f"_new-{uuid.uuid4().hex}")
    lines = rows.select(F.col(name).alias("_file"), *columns, *[F.col(o).alias(f"_by_{o}") for o in order])
    lines = lines.repartition("_file").sortWithinPartitions("_file", *[f"_by_{o}" for o in order])
    # each task hands over its own files; nobody reads the new folder before all are done
    writer = lines.select("_file", *columns).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.options(**CSV_OPTIONS).partitionBy("_file").csv(fresh.toString())
    files = target.getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(files.makeQualified(target).toUri(), conf)
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE

    def put_in_place(folder) -> None:
        value = unquote(folder.getPath().getName().partition("=")[2])
        for part in files.listStatus(folder.getPath()) if folder.isDirectory() else ():
            if part.getPath().getName().startswith("part-"):
                place = hadoop.Path(target, hadoop.Path(None, None, value))
                if files.exists(place) or not files.rename(part.getPath(), place):
                    context.rename(files.makeQualified(part.getPath()), files.makeQualified(place), replace)

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(put_in_place, files.listStatus(fresh)))
    files.delete(fresh, True)  # made above
