"""Scoring texts with a hashed maximum-entropy model.

A word's probability is that of its class given the words before it, times its
share of the class in the training texts. Classes are words with the same last
byte, which tells languages and inflections apart. The class softmax has hashed
features: the word before, the word before that one (a skip feature), and the
last three classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from contactflow.llm.storage import stored
from contactflow.tables import load

CLASSES = 32
FEATURES = 3
SLOTS = 4096  # hashed values of each feature
COMMON = 1 << 17  # at most so many common words go to every worker; the rest are joined
END = b"\n"  # closes every text; white space is never a word


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all tokens, and the number of tokens of each text."""
    hashes, last, sizes = [], [], []
    for text in texts:
        words = (text or b"").lower().split()
        words.append(END)
        sizes.append(len(words))
        hashes.append(np.fromiter(map(xxh64_intdigest, words), "u8", len(words)))
        last.append(np.fromiter((w[-1] for w in words), "u1", len(words)))
    if not sizes:
        return np.zeros(0, "u8"), np.zeros(0, "u1"), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(last) % CLASSES, np.array(sizes)


def contexts(hashes: np.ndarray, classes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Each feature's slot at every token; nothing reaches into the text before."""
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    low = ((hashes >> np.uint64(7)) % np.uint64(SLOTS - 1)).astype("u2") + 1

    def back(values: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros_like(values)
        out[n:] = values[:-n]
        out[place < n] = 0
        return out

    c = classes.astype("i8") + 1
    run = ((back(c, 1) * 33 + back(c, 2)) * 33 + back(c, 3)) * 0x9E3779B1 >> 13
    return [back(low, 1), back(low, 2), (run % SLOTS).astype("u2")]


def log_classes(weights: np.ndarray, bias: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
    """Natural logarithms of all class probabilities at every token."""
    scores = weights[0][slots[0]] + bias
    for w, s in zip(weights[1:], slots[1:]):
        scores += w[s]
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _values(column: pa.Array) -> list[bytes | None]:
    return [x.as_py() for x in column]


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token`` (64-bit hash), ``class`` and ``n`` of every distinct token; batches are counted before the shuffle."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, classes, _ = tokens(_values(batch.column(0)))
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(found.view("i8")), pa.array(classes[first].astype("i4")), pa.array(n)], names=["token", "class", "n"])

    return texts.mapInArrow(each, "token long, class int, n long").groupBy("token", "class").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, class_share: np.ndarray, updates: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and class biases.

    In every update each task sums, for all its tokens, how often a feature
    occurred with a class and how often the model expected it; the differences
    of the sums over all tasks are the gradient. Every weight moves by the
    logarithm of observed over expected, divided by the number of features,
    which never lowers the likelihood.
    """
    bias = np.log(class_share).astype("f4")
    weights = np.zeros((FEATURES, SLOTS, CLASSES), "f4")
    names = [f"{kind}{k}" for kind in "oe" for k in range(CLASSES)]
    for _ in range(updates):
        shared = texts.sparkSession.sparkContext.broadcast(weights)

        def each(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            observed = np.zeros((FEATURES * SLOTS, CLASSES))
            expected = np.zeros((FEATURES * SLOTS, CLASSES))
            for batch in _parts(batches):
                hashes, classes, sizes = tokens(_values(batch.column(0)))
                slots = contexts(hashes, classes, sizes)
                likely = np.exp(log_classes(shared.value, bias, slots))
                for f, s in enumerate(slots):
                    own = slice(f * SLOTS, (f + 1) * SLOTS)
                    observed[own] += np.bincount(s.astype("i8") * CLASSES + classes, minlength=SLOTS * CLASSES).reshape(SLOTS, CLASSES)
                    order = np.argsort(s, kind="stable")
                    values, starts = np.unique(s[order], return_index=True)
                    expected[f * SLOTS + values.astype("i8")] += np.add.reduceat(likely[order], starts, axis=0)
            used = np.flatnonzero(observed.any(axis=1))
            columns = [pa.array(used), *(pa.array(c) for c in observed[used].T), *(pa.array(c) for c in expected[used].T)]
            yield pa.record_batch(columns, names=["slot", *names])

        sums = texts.mapInArrow(each, "slot long, " + ", ".join(f"{n} double" for n in names))
        sums = sums.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toPandas()  # at most FEATURES * SLOTS rows
        at, values = sums["slot"].to_numpy(), sums[names].to_numpy()
        step = np.log((values[:, :CLASSES] + 0.5) / (values[:, CLASSES:] + 0.5)) / FEATURES
        weights = weights.reshape(-1, CLASSES).copy()
        weights[at] += step.astype("f4")
        weights = weights.reshape(FEATURES, SLOTS, CLASSES)
    return weights, bias


def score_texts(docs: DataFrame, held_out: Column, updates: int = 2) -> DataFrame:
    """Scores of all texts by a model of those that are not held out.

    A null text is empty. Word counts are exact: those of the most common words
    are looked up by the workers, all others are joined.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), held_out.alias("held_out"))
    training = rows.where("not held_out").select("text")
    counts = stored(count_tokens(training), "token-counts")
    totals = {r["class"]: r for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()}
    total = sum(r["n"] for r in totals.values())
    types = sum(r["types"] for r in totals.values())
    mass = np.array([totals[k]["n"] + 0.5 * (totals[k]["types"] + 1) if k in totals else 0.5 for k in range(CLASSES)])
    # common words: the highest powers of two of the count that together hold at most COMMON words
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, held = 1 << 62, 0
    for r in sizes:
        held += r["count"]
        if held > COMMON:
            break
        least = 1 << r["power"]
    common = counts.where(F.col("n") >= least).select("token", "n").toPandas().sort_values("token")
    weights, bias = train(training, mass / mass.sum(), updates)
    shared = docs.sparkSession.sparkContext.broadcast((common["token"].to_numpy(), common["n"].to_numpy(), weights))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts, weights = shared.value
        logs = np.log10(known_counts + 0.5)
        for batch in _parts(batches):
            hashes, classes, sizes = tokens(_values(batch.column(1)))
            starts, signed = np.cumsum(sizes) - sizes, hashes.view("i8")
            at = np.minimum(np.searchsorted(known, signed), max(len(known) - 1, 0))
            found = known[at] == signed if len(known) else np.zeros(len(signed), bool)
            own = np.where(found, logs[at], 0.0) if len(known) else np.zeros(len(signed))
            likely = log_classes(weights, bias, contexts(hashes, classes, sizes))[np.arange(len(classes)), classes]
            likely = likely / np.log(10) - np.log10(mass)[classes]
            rest = np.add.reduceat(~found, starts, dtype=np.int64)
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rest)]).astype("i4")), pa.array(signed[~found]))
            columns = [pa.array(sizes), pa.array(sizes - rest), pa.array(np.add.reduceat(own, starts)), pa.array(np.add.reduceat(likely, starts)), rare]
            yield pa.record_batch([batch.column(0), batch.column(2), *columns], names=result.names)

    result = T.StructType([rows.schema["doc_id"]]).add("held_out", "boolean").add("n_tokens", "long").add("n_common", "long")
    result = result.add("common", "double").add("classes", "double").add("rare", T.ArrayType(T.LongType()))
    scored = stored(rows.select("doc_id", "text", "held_out").mapInArrow(each, result).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts.where(F.col("n") < least).select("token", "n"), "token", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("n_rare"))
    logs = F.col("common") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + 0.5 * (types + 1)))).alias("base_score"),
        (logs + F.col("classes")).alias("score"),
    )


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth, chosen by a checksum of the id, is held out of training."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    return score_texts(load(spark, folder, "documents"), fold == 1)
