"""Hard negatives for contrastive training: rows of other labels nearly as close to an anchor as its positives.

Candidates are sorted along a Hilbert curve and stored in blocks, one Parquet
row each, with the least and greatest value of every dimension. For an anchor,
interval arithmetic on these bounds gives the range of scores that a block can
hold, so only blocks that reach the anchor's window are read. The answer is
exact: the bounds leave out nothing that could count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow.llm.storage import stored
from contactflow.tables import load

SAMPLE = 10_000  # vectors that the grid of the curve is fitted to; it only affects the order
BITS = 2  # of the curve for each dimension
BLOCK = 2048  # candidates in a block
GROUP = 512  # anchors that are compared with a block at once
ZONES = 1024  # blocks whose bounds are looked at together


def hilbert(cells: np.ndarray, bits: int) -> list[bytes]:
    """Positions on the Hilbert curve through a grid, as sortable bytes; ``cells`` has one row of coordinates a point."""
    x = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        high, low = np.uint32(1 << level), np.uint32((1 << level) - 1)
        for axis in x:
            swapped = np.where(axis & high, 0, (x[0] ^ axis) & low).astype(np.uint32)
            x[0] ^= np.where(axis & high, low, swapped).astype(np.uint32)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & np.uint32(1 << level), np.uint32((1 << level) - 1), 0).astype(np.uint32)
    x ^= turned
    planes = np.concatenate([(x >> level) & 1 for level in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes, axis=0).T]


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits count as the nearest end of that range."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
    return np.clip(whole(a) @ whole(b).T, -(2**63), 2**63 - 1).astype(np.int64)


def score_ranges(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each vector can have with a member of each block."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    slack = 1e-12 * (np.abs(vectors) @ np.maximum(np.abs(low), np.abs(high)).T)
    ends = -(2.0**63), 2.0**63
    return np.clip(up @ low.T + down @ high.T - slack, *ends), np.clip(up @ high.T + down @ low.T + slack, *ends)


def best(keys: tuple[np.ndarray, ...], score: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores for each distinct combination of keys; ties go to smaller ids."""
    order = np.lexsort((ids, -score, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order))) < top]


def _matrix(cell: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(cell.as_py(), np.float64).reshape(-1, width)


def _list(cell: pa.Scalar) -> np.ndarray:
    return cell.values.to_numpy()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _packed(columns: dict[str, list], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(v, k) for v, k in zip(columns.values(), kinds)], names=list(columns))


LONGS, DOUBLES = pa.list_(pa.int64()), pa.list_(pa.float64())


def in_blocks(rows: DataFrame, width: int, edges: np.ndarray, anchors: str) -> DataFrame:
    """Rows in blocks along the Hilbert curve: ``block``, ``ids``, ``labels``, ``vectors``, bounds ``low`` and ``high``, and which are anchors."""

    def curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(256 * batch.column("vector").flatten().to_numpy()).reshape(-1, width)
            cells = np.stack([np.searchsorted(e, x[:, d], "right") for d, e in enumerate(edges)], axis=1)
            held = [batch.column(c) for c in ("vec_id", "label", "anchor")]
            yield pa.record_batch([*held, pa.array([r.tobytes() for r in x], pa.binary()), pa.array(hilbert(cells, BITS), pa.binary())], names=["vec_id", "label", "anchor", "vector", "curve"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, number, part = None, 0, TaskContext.get().partitionId()

        def block(table: pa.Table) -> pa.RecordBatch:
            x = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(-1, width)
            lists = [table[c].to_pylist() for c in ("vec_id", "label", "anchor")]
            columns = {"block": [(part << 32) | number], "ids": [lists[0]], "labels": [lists[1]], "anchors": [lists[2]], "vectors": [x.tobytes()], "low": [x.min(0)], "high": [x.max(0)]}
            return _packed(columns, [pa.int64(), LONGS, LONGS, pa.list_(pa.bool_()), pa.binary(), DOUBLES, DOUBLES])

        for batch in batches:
            rest = pa.concat_tables([rest] * (rest is not None) + [pa.Table.from_batches([batch])])
            while rest.num_rows >= BLOCK:
                yield block(rest.slice(0, BLOCK))
                rest, number = rest.slice(BLOCK), number + 1
        if rest is not None and rest.num_rows:
            yield block(rest)

    placed = rows.withColumn("anchor", F.expr(anchors)).mapInArrow(curve, "vec_id long, label long, anchor boolean, vector binary, curve binary")
    placed = stored(placed, "curve").repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
    schema = "block long, ids array<long>, labels array<long>, anchors array<boolean>, vectors binary, low array<double>, high array<double>"
    return stored(placed.mapInArrow(pack, schema), "blocks")


def anchor_groups(blocks: DataFrame, width: int, positives: int) -> DataFrame:
    """The anchors of neighbouring blocks together: ``group``, ``ids``, ``labels``, ``vectors`` and ``least``.

    ``least`` is the score that an anchor's positives reach at least, as its own
    block already holds enough such rows; without them it is the least possible.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, part = [], 0, TaskContext.get().partitionId()

        def group() -> pa.RecordBatch:
            ids, labels, x, least = map(np.concatenate, zip(*held))
            columns = {"group": [(part << 32) | number], "ids": [ids], "labels": [labels], "vectors": [x.tobytes()], "least": [least]}
            return _packed(columns, [pa.int64(), LONGS, LONGS, pa.binary(), LONGS])

        for row in _rows(batches):
            ids, labels, x = _list(row["ids"]), _list(row["labels"]), _matrix(row["vectors"], width)
            own = np.flatnonzero(row["anchors"].values.to_numpy(zero_copy_only=False))
            for at in range(0, len(own), GROUP):
                some = own[at : at + GROUP]
                score = inner(x[some], x)
                score[(labels[some][:, None] != labels) | (ids[some][:, None] == ids)] = -(2**63)
                least = np.sort(score, axis=1)[:, -positives] if len(ids) >= positives else np.full(len(some), -(2**63))
                held.append((ids[some], labels[some], x[some], least))
                if sum(len(h[0]) for h in held) >= GROUP:
                    yield group()
                    held, number = [], number + 1
        if held:
            yield group()

    columns = blocks.select("ids", "labels", "anchors", "vectors")
    return stored(columns.mapInArrow(gather, "group long, ids array<long>, labels array<long>, vectors binary, least array<long>"), "anchors")


def compared(groups: DataFrame, blocks: DataFrame, width: int, compare: Callable, schema: str) -> DataFrame:
    """``compare`` for every group of anchors and every block that may hold scores from ``least`` to ``most`` of one of them.

    The bounds of blocks are looked at first; other columns are read only of the blocks chosen.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            zones = row["zones"].values
            bounds = [np.asarray(zones.field(c).flatten()).reshape(-1, width) for c in ("low", "high")]
            low, high = score_ranges(_matrix(row["vectors"], width), *bounds)
            reached = (high >= _list(row["least"])[:, None]) & (low <= _list(row["most"])[:, None])
            block = np.asarray(zones.field("block"))[reached.any(axis=0)]
            wanted = [np.flatnonzero(r) for r in reached.T if r.any()]
            yield _packed({"group": [row["group"].as_py()] * len(block), "block": block, "wanted": wanted}, [pa.int64(), pa.int64(), LONGS])

    chunks = -(-blocks.count() // ZONES)
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(chunks)).alias("chunk")).agg(F.collect_list(F.struct("block", "low", "high")).alias("zones"))
    asked = groups.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    asked = asked.join(zones, "chunk").select("group", "vectors", "least", "most", "zones")
    chosen = stored(asked.mapInArrow(choose, "group long, block long, wanted array<long>"), "chosen-blocks")
    held = blocks.select("block", F.struct("ids", "labels", "vectors").alias("held"))
    return chosen.join(held, "block").join(groups, "group").drop("block").mapInArrow(compare, schema)


def mine(
    vectors: DataFrame, anchors: str, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5, negatives: int = 5, share: int = 80
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are not nearer.

    ``anchors`` is a condition on ``vec_id``. Components count as
    ``floor(256 * x)`` and nearness is the inner product. A negative scores at
    least ``share`` percent of the positive and at most as much. Rows with a
    missing id, label or vector, a component that is null or not finite, or
    another length than most sampled vectors take no part; of rows that share
    an id the smallest counts. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null and label is not null and size(vector) > 0").where(sound)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    width = int(sample.map(len).mode()[0])
    grid = np.floor(256 * np.stack(sample[sample.map(len) == width].to_numpy()))
    edges = np.quantile(grid, np.arange(1, 2**BITS) / 2**BITS, axis=0).T
    blocks = in_blocks(rows.where(F.size("vector") == width), width, edges, anchors)
    groups = anchor_groups(blocks, width, positives)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            some, held = _list(row["wanted"]), row["held"]
            ids, labels = _list(held["ids"]), _list(held["labels"])
            own = _list(row["ids"])[some]
            score = inner(_matrix(row["vectors"], width)[some], _matrix(held["vectors"], width))
            hit = (score >= _list(row["least"])[some][:, None]) & (_list(row["labels"])[some][:, None] == labels) & (own[:, None] != ids)
            a, b = np.nonzero(hit)
            kept = best((a,), score[a, b], ids[b], positives)
            a, b = a[kept], b[kept]
            columns = {"group": [row["group"].as_py()] * len(a), "place": some[a], "anchor_id": own[a], "positive_id": ids[b], "score": score[a, b]}
            yield _packed(columns, [pa.int64()] * 5)

    found = compared(groups.withColumn("most", F.transform("ids", lambda _: F.lit(2**63 - 1))), blocks, width, near, "group long, place long, anchor_id long, positive_id long, score long")
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    found = stored(found.withColumn("n", first).where(F.col("n") <= positives).drop("n"), "positives")
    windows = found.groupBy("group").agg(F.collect_list(F.struct("place", "positive_id", "score")).alias("windows"))

    def with_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            place, score = (np.asarray(row["windows"].values.field(c)) for c in ("place", "score"))
            least, most = np.full(len(row["ids"]), 2**63 - 1), np.full(len(row["ids"]), -(2**63))
            floor = np.array([-(-share * s // 100) for s in score.tolist()], np.int64)
            np.minimum.at(least, place, floor)
            np.maximum.at(most, place, score)
            columns = {name: [row[name].as_py()] for name in ("group", "ids", "labels", "vectors", "windows")} | {"least": [least], "most": [most]}
            yield _packed(columns, [pa.int64(), LONGS, LONGS, pa.binary(), row["windows"].type, LONGS, LONGS])

    schema = "group long, ids array<long>, labels array<long>, vectors binary, windows array<struct<place: long, positive_id: long, score: long>>, least array<long>, most array<long>"
    asked = stored(groups.drop("least").join(windows, "group").mapInArrow(with_windows, schema), "windows")

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            some, held = _list(row["wanted"]), row["held"]
            ids, labels = _list(held["ids"]), _list(held["labels"])
            place, positive, reached = (np.asarray(row["windows"].values.field(c)) for c in ("place", "positive_id", "score"))
            score = inner(_matrix(row["vectors"], width)[some], _matrix(held["vectors"], width))
            hit = (score >= _list(row["least"])[some][:, None]) & (score <= _list(row["most"])[some][:, None]) & (_list(row["labels"])[some][:, None] != labels)
            a, b = np.nonzero(hit)
            # every hit meets the windows of its anchor
            order = np.argsort(place, kind="stable")
            starts, ends = (np.searchsorted(place[order], some[a], side) for side in ("left", "right"))
            n = ends - starts
            w = order[np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())]
            a, b = np.repeat(a, n), np.repeat(b, n)
            floor = np.array([-(-share * s // 100) for s in reached.tolist()], np.int64)
            inside = (score[a, b] >= floor[w]) & (score[a, b] <= reached[w])
            a, b, w = a[inside], b[inside], w[inside]
            kept = best((w,), score[a, b], ids[b], negatives)
            a, b, w = a[kept], b[kept], w[kept]
            columns = {"anchor_id": _list(row["ids"])[some][a], "positive_id": positive[w], "negative_id": ids[b], "positive_score": reached[w], "negative_score": score[a, b]}
            yield _packed(columns, [pa.int64()] * 5)

    out = compared(asked, blocks, width, between, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    out = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negative_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, after every seventh label was moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(load(spark, folder, "embeddings").withColumn("label", moved), "vec_id % 100 = 0")
