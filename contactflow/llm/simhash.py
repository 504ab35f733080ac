"""SimHash near-duplicates by meeting in the middle.

Two fingerprints that differ in at most ``2 * half`` bits have a value between
them that differs from each in at most ``half`` bits. Every fingerprint emits
all values within ``half`` bits; fingerprints that meet in a value are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from contactflow.llm.components import components
from contactflow.llm.storage import stored
from contactflow.tables import load

BITS = 64


def fingerprint(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer; 0 without words.

    ASCII letters are lower-cased. Repeated shingles count each time, and a bit
    is set when over half of the shingles' hashes have it.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` of every row; a null text counts as empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(each, T.StructType([rows.schema["doc_id"], T.StructField("fp", T.LongType())]))


def ball(half: int) -> list[int]:
    """Signed masks that flip at most ``half`` of 64 bits."""
    masks = [sum(1 << b for b in bits) for n in range(half + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that connect all distinct values of ``fp`` within ``max_bits`` (an even number) of each other.

    All fingerprints that meet in a value are within ``max_bits`` of each
    other, and at most as many as the ball has values, so linking each to the
    smallest of them keeps every connection without forming all pairs.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = F.array(*[F.lit(m) for m in ball(max_bits // 2)])
    near = prints.select("fp").distinct().select("fp", F.explode(masks).alias("mask"))
    near = near.select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("middle"))
    met = near.withColumn("low", F.min("fp").over(Window.partitionBy("middle")))
    pairs = met.where("fp != low").select(F.col("fp").alias("a"), F.col("low").alias("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` linked to it over any number of steps."""
    prints = stored(fingerprints(docs, words=words), "fingerprints")
    roots = components(links(prints, max_bits)).withColumnRenamed("node", "fp")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    first = first.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    ids = first.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = first.join(ids, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    return near_duplicates(load(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without near-duplicates: of each group, the row with the smallest ``doc_id`` stays.

    Of rows that share that ``doc_id``, one of each text stays. Rows without a
    ``doc_id`` cannot be told apart from each other and all stay.
    """
    groups = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("kept_id"), F.xxhash64("text").alias("kept_text"))
    known = rows.join(groups, "kept_id", "left_semi").dropDuplicates(["kept_id", "kept_text"])
    return known.unionByName(rows.where("kept_id is null")).select("doc.*")
