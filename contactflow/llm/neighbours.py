"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut in two halves and each half is assigned to the nearest of a few
centroids; a pair of centroids names a cell. A query visits cells in the order
of the summed distance of its halves to the cell's centroids and compares
itself exactly with the vectors that it finds there.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.llm.storage import stored
from contactflow.tables import load

SAMPLE = 20_000  # vectors that the centroids are fitted to
BLOCK = 4096  # vectors, and queries, that one comparison handles at once


def centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced starting points."""
    found = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = distances(points, found).argmin(axis=1)
        for k in range(len(found)):
            if (own := nearest == k).any():
                found[k] = points[own].mean(axis=0)
    return found


def distances(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ found.T + (found**2).sum(1)


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in ascending order of ``first[i] + second[j]`` until they hold ``wanted`` vectors.

    A heap holds the frontier: a pair enters it once the pairs before it in
    either direction were taken.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, entered, out, held = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heappop(heap)
        cell = int(rows[i]) * len(second) + int(columns[j])
        if sizes[cell]:
            out.append(cell)
            held += int(sizes[cell])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in entered:
                entered.add((a, b))
                heappush(heap, (first[rows[a]] + second[columns[b]], a, b))
    return out


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of rows with an id and a finite vector that is not zero."""
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("vec_id is not null and size(vector) > 0").where(sound & F.exists("vector", lambda x: x != 0))


def _unit(column: pd.Series) -> np.ndarray:
    """Vectors of length one; scaled first so that extreme components neither overflow nor vanish."""
    x = np.stack(column.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def nearest(
    vectors: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", top: int = 5, cells: int = 16, share: float = 0.65
) -> DataFrame:
    """The ``top`` nearest other rows of each query by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vec_id``. Each half has ``cells``
    centroids, and a query visits cells until they hold ``share`` of all
    vectors; embeddings with clear clusters need far less than those without.
    Rows with equal vectors have equal scores, so the ``top + 1`` smallest ids
    of each distinct vector are enough for an exact answer. Vectors of another
    length than most sampled ones take no part.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors, key, vector), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    out = T.StructType().add("query_id", "long").add("rank", "integer").add("vec_id", "long").add("score", "double")
    if not len(sample):
        return spark.createDataFrame([], out)
    width = int(sample["vector"].map(len).mode()[0])
    points = _unit(sample["vector"][sample["vector"].map(len) == width])
    half = width // 2
    books = centroids(points[:, :half].copy(), cells), centroids(points[:, half:].copy(), cells)
    rows = rows.where(F.size("vector") == width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _unit(batch.column(1).to_pandas())
                cell = distances(x[:, :half], books[0]).argmin(1) * len(books[1]) + distances(x[:, half:], books[1]).argmin(1)
                yield pa.record_batch([*batch.columns, pa.array(cell, pa.int64())], names=["vec_id", "vector", "cell"])

    order = Window.partitionBy("vector").orderBy("vec_id")
    entries = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= top + 1).select("vec_id", "vector")
    entries = stored(entries.mapInArrow(place, "vec_id long, vector array<double>, cell long"), "cells")
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for r in entries.groupBy("cell").count().collect():  # at most cells * cells rows
        sizes[r["cell"]] = r["count"]
    wanted = max(share * sizes.sum(), 20 * (top + 1))
    blocks = np.maximum(-(-sizes // BLOCK), 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _unit(batch.column(1).to_pandas())
                near = zip(distances(x[:, :half], books[0]), distances(x[:, half:], books[1]))
                yield pa.record_batch([*batch.columns, pa.array([visit(a, b, sizes, wanted) for a, b in near], pa.list_(pa.int64()))], names=["vec_id", "vector", "visited"])

    queries = rows.where(is_query)
    queries = stored(queries.mapInArrow(route, "vec_id long, vector array<double>, visited array<long>"), "queries")
    groups = max(1, -(-queries.count() // BLOCK))
    spread = F.array(*[F.lit(int(b)) for b in blocks])
    # every block of a cell's vectors meets every block of the queries that visit the cell
    left = entries.select(
        "cell", (F.pmod(F.xxhash64("vec_id"), F.get(spread, F.col("cell").cast("int")))).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "vec_id", "vector",
    )
    right = queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), "vec_id", "vector", F.explode("visited").alias("cell"))
    right = right.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), (F.get(spread, F.col("cell").cast("int")) - 1).cast("long"))).alias("block"), "group", "vec_id", "vector")

    def compare(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        found = found.sort_values("vec_id", kind="stable")
        ids, x, parts = found["vec_id"].to_numpy(), _unit(found["vector"]), []
        for at in range(0, len(asked), 256):
            own = asked["vec_id"].to_numpy()[at : at + 256]
            # one product for each query: equal vectors get equal scores wherever they stand
            scores = np.einsum("qd,nd->qn", _unit(asked["vector"].iloc[at : at + 256]), x)
            scores[own[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            got = np.take_along_axis(scores, best, 1)
            parts.append(pd.DataFrame({"query_id": np.repeat(own, best.shape[1]), "vec_id": ids[best].ravel(), "score": got.ravel()}))
        out = pd.concat(parts)
        return out[out["score"] > -np.inf]

    keys = ["cell", "block", "group"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return nearest(load(spark, folder, "embeddings"), "vec_id % 50 = 0")
