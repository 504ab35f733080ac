"""Token ids in grammar-compressed shards (Re-Pair).

A shard holds the ids of consecutive documents. Frequent neighbouring pairs are
replaced by new symbols, again and again; the shard keeps the rules, the
remaining symbols and how many ids each symbol stands for, so that any range of
ids can be decoded without the rest. Shards are rows of a Parquet table, which
works on every store that Spark writes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.llm.pieces import library_encoder, read_tokenizer, slices, vocabulary_size
from contactflow.llm.storage import stored
from contactflow.tables import load, scratch_dir

SHARD_IDS = 1 << 20  # a shard ends with the document that reaches this many ids
BUCKETS = 1 << 18


def compress(ids: np.ndarray, first: int, least: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (two columns) of a sequence of ids below ``first``; rule ``n`` is symbol ``first + n``.

    Each round counts all neighbouring pairs and replaces those that occur
    ``least`` times; overlapping pairs are taken from the left. It ends when
    there are none.
    """
    symbols, rules, made = ids.astype(np.uint32), [], 0
    while len(symbols) > 1:
        slots = (symbols[:-1] * np.uint32(40503) + symbols[1:] * np.uint32(9973)) & np.uint32(BUCKETS - 1)
        at = np.flatnonzero((np.bincount(slots, minlength=BUCKETS) >= least)[slots])  # others are too rare
        coded = pa.array((symbols[at].astype(np.int64) << 32) | symbols[at + 1]).dictionary_encode()
        pairs, pair = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        counts = np.bincount(pair, minlength=len(pairs))
        order = np.flatnonzero(counts >= least)
        if not len(order):
            break
        rule = np.full(len(pairs), -1)
        rule[order] = np.arange(len(order))
        rule = rule[pair]
        at, rule = at[rule >= 0], rule[rule >= 0]
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of runs of overlapping pairs
        even = (np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))) % 2 == 0
        at, rule = at[even], rule[even]
        symbols[at] = first + made + rule
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, made = symbols[kept], made + len(order)
        rules.append(np.stack([pairs[order] >> 32, pairs[order] & 0xFFFFFFFF], axis=1))
    return symbols.astype("<u4"), np.concatenate(rules).astype("<u4") if rules else np.zeros((0, 2), "<u4")


def lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    out = np.ones(len(rules), np.int64)
    size = lambda s: out[s - first] if s >= first else 1
    for n, (a, b) in enumerate(rules.tolist()):
        out[n] = size(a) + size(b)
    return out


@lru_cache(2)
def _single(first: int) -> list[bytes]:
    """Each id below ``first`` as the files hold it."""
    return [i.to_bytes(4, "little") for i in range(first)]


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that symbols stand for.

    Every rule stood for at least a few separate stretches of the shard when it
    was made, so all rules together hold little more than the shard itself.
    """
    held = _single(first).copy()
    for a, b in rules.tolist():
        held.append(held[a] + held[b])
    return np.frombuffer(b"".join(map(held.__getitem__, symbols.tolist())), "<u4")


def read_range(symbols: np.ndarray, rules: np.ndarray, sizes: np.ndarray, first: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``, expanding only the symbols that hold them."""
    spans = np.where(symbols >= first, sizes[np.maximum(symbols.astype(np.int64) - first, 0)] if len(sizes) else 1, 1)
    ends = np.cumsum(spans)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + count, "left") + 1
    skip = start - (int(ends[a - 1]) if a else 0)
    return expand(symbols[a:b], rules, first)[skip : skip + count]


SHARD = (
    T.StructType().add("part", "integer").add("shard", "integer").add("first_symbol", "long").add("symbols", "binary")
    .add("rules", "binary").add("sizes", "binary").add("doc_sizes", "binary").add("doc_ids", T.ArrayType(T.LongType()))
)


def write_shards(docs: DataFrame, path: str, definition: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending order of ``doc_id`` (null first).

    Rows that share a ``doc_id`` are ordered by their text. ``part`` and
    ``shard`` number the shards in that order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    first = max(vocabulary_size(definition), end_id + 1)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(shared.value), TaskContext.get().partitionId()
        keys, parts, held, shard = [], [], 0, 0

        def close() -> pa.RecordBatch:
            symbols, rules = compress(np.concatenate(parts), first)
            blobs = [symbols, rules, lengths(rules, first).astype("<u4"), np.array([len(p) for p in parts], "<i8")]
            values = [part, shard, first, *(b.tobytes() for b in blobs), keys]
            return pa.RecordBatch.from_pylist([dict(zip(SHARD.names, values))], schema=SHARD_ARROW)

        for batch in slices(batches, 1):
            ids, at = encoder.ids(batch.column(1))
            ends = (at[1:] + np.arange(1, len(at))).tolist()
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            for key, start, end in zip(batch.column(0).to_pylist(), [0, *ends], ends):
                keys.append(key)
                parts.append(ids[start:end])
                held += end - start
                if held >= shard_ids:
                    yield close()
                    keys, parts, held, shard = [], [], 0, shard + 1
        if keys:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(each, SHARD).write.parquet(path)


SHARD_ARROW = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("first_symbol", pa.int64())]
    + [(c, pa.binary()) for c in ("symbols", "rules", "sizes", "doc_sizes")]
    + [("doc_ids", pa.list_(pa.int64()))]
)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of every document, decoded from the files."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = expand(np.frombuffer(row["symbols"], "<u4"), rules, row["first_symbol"])
                sizes = np.frombuffer(row["doc_sizes"], "<i8")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends.tolist(), sizes.tolist())]
                same = [pa.array(np.full(len(sizes), row[c]), pa.int32()) for c in ("part", "shard")]
                yield pa.record_batch(
                    [*same, pa.array(row["doc_ids"], pa.int64()), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    schema = "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long"
    docs = stored(spark.read.schema(SHARD).parquet(path).mapInArrow(each, schema), "shard-documents")
    # where a shard starts: the ids of all parts before its own, then of the shards before it in its part
    shards = docs.groupBy("part", "shard").agg(F.sum("n_tokens").alias("held"))
    parts = shards.groupBy("part").agg(F.sum("held").alias("part_held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_held").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("shard_start", F.coalesce(F.sum("held").over(within), F.lit(0))).join(parts, "part")
    start = (F.col("part_start") + F.col("shard_start") + F.col("inside")).alias("start")
    return docs.join(shards, ["part", "shard"]).select("doc_id", start, "n_tokens", "ids_crc32")


def packed_report(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents to shards and report every document as read back from them."""
    definition = read_tokenizer("byte_bpe_50k.json", tokenizer)
    path = scratch_dir(spark, "token-shards")
    write_shards(load(spark, folder, "documents"), path, definition, end_id)
    return read_shards(spark, path)
