"""Repeated byte strings, found by ranking positions over growing lengths.

Positions are ranked by the bytes that follow them, first over a part of the
wanted length, then by pairs of ranks that together cover all of it; positions
that become unique leave. Ranks are names: equal strings have equal ones.

Anchors keep the number of ranked rows far below the number of bytes. An anchor
is a position whose next bytes have a small name, so equal strings have equal
anchors. All strings whose first anchor is the same form a group and share the
bytes from the anchor on. A group whose bytes from its first to its last string
occur twice is repeated as a whole; only groups that share a part are ranked
position by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.llm.storage import stored
from contactflow.tables import load

BASE = 0x5851F42D4C957F2D | 1
CODES = np.random.default_rng(9).integers(0, 2**63, 256).astype("u8")
TOGETHER = 1 << 19  # bytes of short texts that are ranked at once


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, "u8")
    out[0] = 1
    return np.cumprod(out)


def _mixed(found: np.ndarray) -> np.ndarray:
    found = (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(29))


class Names:
    """64-bit names of all parts of a byte string, from sums over its prefixes."""

    up, down = _powers(BASE, TOGETHER), _powers(pow(BASE, -1, 1 << 64), TOGETHER)

    def __init__(self, data: bytes):
        n = len(data)
        if n >= len(self.up):
            self.up, self.down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        self.sums = np.zeros(n + 1, "u8")
        np.cumsum(CODES[np.frombuffer(data, "u1")] * self.up[:n], out=self.sums[1:])

    def everywhere(self, size: int) -> np.ndarray:
        """The name of the next ``size`` bytes at every position that has so many."""
        n = max(len(self.sums) - size, 0)
        return _mixed((self.sums[size:] - self.sums[:n]) * self.down[:n] + np.uint64(size))

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[start + size] - self.sums[start]) * self.down[start] + np.asarray(size).astype("u8"))


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``low`` to its ``high``."""
    n = np.maximum(high - low + 1, 0)
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


def groups(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """All starts of ``size`` bytes in groups: text number, first and last start, names of the shared and of all bytes.

    Two starts of equal strings are in groups with equal shared bytes. Starts
    without an anchor in reach are groups of their own.
    """
    first, spacing = max(1, size // 4), max(2, size // 8)
    names = Names(b"".join(texts))
    ends = np.cumsum([len(t) for t in texts])
    begins = np.concatenate([[0], ends[:-1]])
    anchor = np.flatnonzero(names.everywhere(first) < np.uint64(2**64 // spacing))
    text = np.searchsorted(ends, anchor, "right")
    inside = anchor + first <= ends[text]
    anchor, text = anchor[inside], text[inside]
    # the starts that an anchor may serve begin after the anchor before it
    new = np.diff(text, prepend=-1) != 0
    low = np.where(new, begins[text], np.concatenate([[0], anchor[:-1] + 1])[: len(anchor)])
    last = ends[text] - size
    found = []
    for near in range(0, size - first + 1, first):
        far = min(near + first - 1, size - first)
        a, b = np.maximum(low, anchor - far), np.minimum(last, anchor - near)
        some = a <= b
        a, b = a[some], b[some]
        found.append((text[some], a, b, names.of(anchor[some], size - far), names.of(a, b - a + size)))
    # starts too far before the next anchor, and those after a text's last one
    tails = begins.copy()
    tails[text] = anchor + 1  # of a text's anchors, the last one counts
    alone = _ranges(np.concatenate([low, tails]), np.concatenate([np.minimum(last, anchor - (size - first) - 1), ends - size]))
    whole = names.of(alone, size)
    found.append((np.searchsorted(ends, alone, "right"), alone, alone, whole, whole))
    text, a, b, shared, cover = (np.concatenate(c) for c in zip(*found))
    return text, a - begins[text], b - begins[text], shared, cover


def _together(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Rows and texts of at least ``least`` bytes, short ones gathered up to a bounded size."""
    rows, texts, held = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if len(text) < least:
                continue
            if texts and held + len(text) > TOGETHER:
                yield np.array(rows), texts
                rows, texts, held = [], [], 0
            rows.append(row)
            texts.append(text)
            held += len(text)
    if texts:
        yield np.array(rows), texts


def repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """``row``, ``low``, ``high``: the next ``size`` bytes of every position from ``low`` to ``high`` also start anywhere else.

    ``docs`` has a unique ``row`` and the ``text`` as binary.
    """

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _together(batches, size):
            text, low, high, shared, cover = groups(texts, size)
            columns = [rows[text], low.astype("i4"), high.astype("i4"), shared.view("i8"), cover.view("i8")]
            yield pa.record_batch([pa.array(c) for c in columns], names=["row", "low", "high", "shared", "cover"])

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = size // 2
        for batch in batches:
            for row, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                low, high, single = (spans.values.field(c).to_numpy(zero_copy_only=False) for c in range(3))
                at, names = _ranges(low.astype("i8"), high.astype("i8")), Names(text.as_py())
                columns = [np.full(len(at), row), at.astype("i4"), np.repeat(single, high - low + 1)]
                columns += [names.of(at, half).view("i8"), names.of(at + half, size - half).view("i8")]
                yield pa.record_batch([pa.array(c) for c in columns], names=["row", "at", "single", "rank", "next_rank"])

    # naming the groups again costs less than keeping those that occur once
    found = docs.mapInArrow(grouped, "row long, low int, high int, shared long, cover long")
    often = found.groupBy("shared").agg(F.count("*").alias("n"), (F.min("cover") != F.max("cover")).alias("varied"))
    found = stored(found.join(often.where("n > 1").drop("n"), "shared"), "string-groups")
    # of equal groups one is ranked further; the three values come from the same row
    covers = found.where("varied").groupBy("cover").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("row", "low", "high")])
    covers = stored(covers, "string-groups")
    whole = found.where("varied").join(covers.where("n > 1").select("cover"), "cover", "left_semi")
    spans = covers.groupBy("row").agg(F.collect_list(F.struct("low", "high", (F.col("n") == 1).alias("single"))).alias("spans"))
    ranks = docs.join(spans, "row").select("row", "text", "spans")
    ranks = ranks.mapInArrow(ranked, "row long, at int, single boolean, rank long, next_rank long")
    ranks = stored(ranks.select("row", "at", "single", F.xxhash64("rank", "next_rank").alias("rank")), "ranks")
    twice = ranks.groupBy("rank").agg(F.count("*").alias("n"), F.max("single").alias("open")).where("n > 1 and open")
    parts = ranks.where("single").join(twice.select("rank"), "rank", "left_semi").select("row", F.col("at").alias("low"), F.col("at").alias("high"))
    return found.where("not varied").select("row", "low", "high").unionByName(whole.select("row", "low", "high")).unionByName(parts)


def cut(text: bytes, low: np.ndarray, high: np.ndarray, size: int) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed and the rest, when ``size`` bytes from every start between ``low`` and ``high`` go."""
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, low, 1)
    np.add.at(edge, high + size, -1)
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(gone.astype("i1"), prepend=0) == 1))
    return int(gone.sum()), runs, np.frombuffer(text, "u1")[~gone].tobytes()


def repeated_bytes_report(spark: SparkSession, folder: str, size: int = 400) -> DataFrame:
    """For every document: its bytes, those covered by repeated strings of ``size`` bytes, their runs, and a digest of the rest.

    A null text is empty. Rows that share a ``doc_id`` are documents of their own.
    """
    docs = load(spark, folder, "documents").select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    docs = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    spans = repeated_spans(docs.select("row", "text"), size).groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2)):
                text, removed, runs = text.as_py(), 0, 0
                rest = text
                if found.is_valid:
                    low, high = (found.values.field(c).to_numpy().astype("i8") for c in range(2))
                    removed, runs, rest = cut(text, low, high, size)
                out.append((len(text), removed, runs, sha256(rest).hexdigest()))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.string()]
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = docs.join(spans, "row", "left").select("doc_id", "text", "spans")
    result = T.StructType([rows.schema["doc_id"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        result.add(name, "long")
    return rows.mapInArrow(each, result.add("kept_sha256", "string"))
