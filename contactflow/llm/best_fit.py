"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only how often each length occurs matters for the number of sequences. A
configuration is a set of lengths that fits one sequence; a linear program says
how many sequences each configuration fills. It is solved by multiplicative
weights: each round a knapsack over the current prices of lengths finds the best
configuration, and lengths that fall behind become dearer. The solution is
rounded to whole sequences, and what is left over goes to the fullest sequence
with room (best fit, longest first). The driver handles counts of lengths only;
every piece then finds its own place from its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow.llm.pieces import library_encoder, read_tokenizer, slices
from contactflow.llm.storage import stored
from contactflow.tables import load

ROUNDS_PER_LENGTH = 3
PRICE_RATE = 0.3  # how fast a length that falls behind becomes dearer


def best_configuration(prices: np.ndarray, room: int) -> Counter:
    """How many of each length fill ``room`` at the highest total price; ``prices[l]`` is for length ``l``, -inf if there is none."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for size in range(1, room + 1):
        value = prices[1 : size + 1] + best[size - 1 :: -1][:size]
        length = int(value.argmax())
        best[size] = best[size - 1]
        if value[length] > best[size]:
            best[size], last[size] = value[length], length + 1
    found: Counter = Counter()
    while room:
        if last[room]:
            found[int(last[room])] += 1
        room -= int(last[room]) or 1
    return found


def solve(counts: np.ndarray) -> list[tuple[tuple[tuple[int, int], ...], float]]:
    """Configurations, as pairs of length and number, and how many sequences each fills; ``counts[l]`` pieces have length ``l``."""
    room, sizes = len(counts) - 1, np.arange(len(counts), dtype=float)
    total, rounds = (counts * sizes).sum() / room, ROUNDS_PER_LENGTH * int((counts > 0).sum())
    used, filled = np.zeros(room + 1), Counter()
    for n in range(rounds):
        behind = n / rounds - used / np.maximum(counts, 1)
        chosen = best_configuration(np.where(counts > 0, sizes * np.exp(PRICE_RATE * behind), -np.inf), room)
        filled[tuple(sorted(chosen.items(), reverse=True))] += total / rounds
        for length, number in chosen.items():
            used[length] += number * total / rounds
    return filled.most_common()


def arrange(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go, for any number of pieces.

    Rows of (length, rank, number, sequence, offset), in order: from that rank
    on among pieces of the length, each sequence from ``sequence`` on takes
    ``number`` of them from ``offset`` on.
    """
    room = len(counts) - 1
    left, sequence, rows = counts.astype(np.int64), int(counts[room]), [(room, 0, 1, 0, 0)]
    left[room] = 0
    rank = np.zeros(room + 1, np.int64)
    free: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and number of sequences
    for configuration, times in solve(left) if left.any() else ():
        times = min([round(times)] + [int(left[length]) // number for length, number in configuration])
        if times:
            offset = 0
            for length, number in configuration:
                rows.append((length, int(rank[length]), number, sequence, offset))
                rank[length] += times * number
                left[length] -= times * number
                offset += length * number
            free.setdefault(room - offset, []).append((sequence, times))
            sequence += times
    for length in range(room - 1, 0, -1):
        while left[length]:
            fits = min((f for f, held in free.items() if f >= length and held), default=None)
            if fits is None:
                free.setdefault(room, []).append((sequence, int(left[length])))
                sequence += int(left[length])
                continue
            first, number = free[fits].pop()
            taken = min(number, int(left[length]))
            if taken < number:
                free[fits].append((first + taken, number - taken))
            rows.append((length, int(rank[length]), 1, first, room - fits))
            free.setdefault(fits - length, []).append((first, taken))
            rank[length] += taken
            left[length] -= taken
    return np.array(sorted(rows), np.int64)


def locate(rows: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, given their length and their rank among pieces of that length."""
    width = int(rows[:, 1].max(initial=0)) + int(rank.max(initial=0)) + 2
    row = rows[np.searchsorted(rows[:, 0] * width + rows[:, 1], length * width + rank, "right") - 1]
    behind = rank - row[:, 1]
    return row[:, 3] + behind // row[:, 2], row[:, 4] + behind % row[:, 2] * length


def pack(docs: DataFrame, definition: str, end_id: int, room: int = 1024) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most ``room`` tokens.

    A document's tokens end with ``end_id``; a null text is empty. Longer ones
    are cut into pieces of ``room``, of which the first may be shorter. Returns
    ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian, four bytes each), ``ids_crc32``,
    ``sequence_id`` and ``offset``. Rows a document, or its ``doc_id``, are packed like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(shared.value), TaskContext.get().partitionId()
        before = np.zeros(room + 1, np.int64)
        for batch in slices(batches, 1):
            ids, at = encoder.ids(batch.column(1))
            ids = np.insert(ids, at[1:], end_id)
            size = np.diff(at) + 1
            pieces = -(-size // room)
            doc = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            rest = size - (pieces - 1) * room
            length = np.where(piece == 0, rest[doc], room)
            start = np.where(piece == 0, 0, rest[doc] + (piece - 1) * room)
            ends = np.append(0, np.cumsum(length))
            order = np.argsort(length, kind="stable")
            rows = np.bincount(length, minlength=room + 1)
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - np.repeat(np.cumsum(rows) - rows, rows)
            place += before[length]
            before += rows
            raw = ids.astype("<u4")
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            held = [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(raw)]
            columns = [
                batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(doc), held),
                pa.array(np.full(len(doc), part), pa.int32()), pa.array(place),
            ]
            yield pa.record_batch(columns, names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, place long"
    pieces = stored(rows.mapInArrow(cut, schema), "token-pieces")
    held = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("held")), "piece-lengths")
    counts = np.zeros(room + 1, np.int64)
    for r in held.groupBy("length").agg(F.sum("held").alias("held")).collect():  # at most ``room`` rows
        counts[r["length"]] = r["held"]
    plan = docs.sparkSession.sparkContext.broadcast(arrange(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = locate(plan.value, length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("part", "length", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    found = pieces.join(held, ["part", "length"]).withColumn("found", placed("length", F.col("before") + F.col("place")))
    return found.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "found.sequence_id", "found.offset")


def sequence_report(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its place in sequences of 1024 tokens, and a checksum of its ids."""
    packed = pack(load(spark, folder, "documents"), read_tokenizer("byte_bpe_50k.json", tokenizer), end_id)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
