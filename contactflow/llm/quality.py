"""Line-first quality rules: judge lines, drop the bad ones, then judge the text.

Everything is a column expression, so the rules run inside the scan of the
documents and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.tables import load

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8

# Ends of a finished sentence or quotation; closing quotes and brackets may follow.
SENTENCE_END = r"[.!?:;…。！？؟।][\"'”’»)\]]*\s*$"
# Separators between the entries of a menu or breadcrumb.
MENU_SEPARATOR = r"[|»›•]|&gt;"
# Phrases of notices that sites put around their articles, in lower case.
NOTICES = (
    r"all rights reserved|copyright|©|cookie|privacy policy|terms of (use|service)|licensed under"
    r"|under the .{0,40}licen[sc]e|javascript|sign (in|up)|log ?in|subscribe|newsletter|skip to content|lorem ipsum"
)
NOTICE_CHARS = 300


def _total(array: Column) -> Column:
    return F.aggregate(array, F.lit(0).cast("long"), lambda a, x: a + x)


def _line_verdict(line: Column) -> Column:
    """A line's length and whether any rule fails it; blank lines are neutral."""
    size = F.length(F.trim(line))
    words = F.regexp_count(line, F.lit(WORD))
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    unfinished = ~line.rlike(SENTENCE_END)
    cluttered = symbols * 5 > words
    menu = F.regexp_count(line, F.lit(MENU_SEPARATOR)) * 4 > words
    notice = (size <= NOTICE_CHARS) & F.lower(line).rlike(NOTICES)
    return F.struct(
        line.alias("line"),
        size.cast("long").alias("size"),
        ((size > 0) & (unfinished | cluttered | menu | notice)).alias("failed"),
    )


def judged(docs: DataFrame, text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Judge every document.

    Returns ``doc`` (the input row as a struct, so its columns cannot clash
    with the new ones), the text's counts, ``clean_text`` (the lines that pass)
    and ``kept``. A null text counts as empty. A document is rejected when it
    has under 20 words, when more than 30% of its words lie in eight-word
    windows that the text repeats, or when the failing lines hold more than
    ``max_lost`` of its characters.

    Repeated windows are found by 64-bit hashes of the windows of one text.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = rows.select(
        "doc",
        "body",
        F.regexp_extract_all("body", F.lit(WORD), F.lit(0)).alias("words"),
        F.split("body", "\n").alias("lines"),
    )
    rows = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: x.rlike(WORD)).alias("filled"),
        F.transform("lines", _line_verdict).alias("verdicts"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    last = F.size("codes") - WINDOW_WORDS
    rows = rows.withColumn(
        "windows",
        F.when(
            last >= 0,
            F.transform(
                F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                lambda i: F.xxhash64(*[F.get("codes", i + k) for k in range(WINDOW_WORDS)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    rows = rows.withColumn(
        "ranked",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    )

    def twice(x: Column, i: Column) -> Column:
        before, after = F.get("ranked", i - 1)["h"], F.get("ranked", i + 1)["h"]
        return x["h"].eqNullSafe(before) | x["h"].eqNullSafe(after)

    rows = rows.withColumn("starts", F.sort_array(F.transform(F.filter("ranked", twice), lambda x: x["at"])))
    covered = F.transform(
        "starts",
        lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW_WORDS))).cast("long"),
    )
    size = _total(F.transform("verdicts", lambda v: v["size"]))
    lost = _total(F.transform("verdicts", lambda v: F.when(v["failed"], v["size"]).otherwise(0)))
    rows = rows.select(
        "doc",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_total(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        size.alias("n_chars"),
        lost.alias("n_lost_chars"),
        F.array_join(F.transform(F.filter("verdicts", lambda v: ~v["failed"]), lambda v: v["line"]), "\n").alias("clean_text"),
    )
    rows = rows.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    kept = ~F.col("base_failed") & (F.col("n_lost_chars") <= max_lost * F.col("n_chars"))
    # A filter on the verdict would be pushed down to the scan as one nested
    # expression that repeats the work for every word; Spark does not move a
    # filter past a column that depends on the partition.
    return rows.withColumn("kept", kept & (F.spark_partition_id() >= 0))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of every document."""
    return judged(load(spark, folder, "documents").select("doc_id", "text")).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lost_chars",
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass, without their failing lines; ``n_chars`` follows the text."""
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged(docs).where("kept").select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
