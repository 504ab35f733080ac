"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order. A document's virtual
finish time is what its source has sent up to and with it, divided by the
source's target; the documents that finish first, over all sources, are taken
until the budget is spent. When a source has sent everything it starts over,
up to ``epochs`` times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow.llm.quality import WORD
from contactflow.llm.storage import stored
from contactflow.tables import load

# Running sums are taken in two steps, over sums of these slices and then inside
# each slice, so that no source and no stretch of time is summed in one task.
SLICES = 4096


def _position(key: str, text: str) -> Column:
    """A document's place in the shuffled order of its source, in 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key), F.col(text)), 1)


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, epochs: int) -> DataFrame:
    """Each source's size and target.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` of all sizes. A target ends at ``epochs`` times its source's size;
    what is left goes to the others by weight. With sources ordered by that
    limit for each unit of weight, the limited ones come first, and the first
    source that stays within its limit settles the level of all that follow.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("weight", F.get(cycle, (F.row_number().over(every) - 1) % len(weights)))
    totals = totals.withColumn("limit", F.col("source_size") * float(epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    budget = F.sum("source_size").over(whole) * share
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    totals = totals.withColumn("level", level)
    within = F.col("level") * F.col("weight") <= F.col("limit")
    settled = F.min_by(F.when(within, F.col("level")), F.when(within, F.col("limit") / F.col("weight"))).over(whole)
    return totals.withColumn("target", F.least("limit", F.coalesce(settled * F.col("weight"), F.col("limit")))).select(
        "source", "source_size", "target"
    )


def _running(rows: DataFrame, group: list[Column], slice_: str, order: str) -> DataFrame:
    """Adds ``sent``: the sum of ``size`` up to each row, by ``order`` inside ``group``; ties are summed together."""
    sums = rows.groupBy(*group, slice_).agg(F.sum("size").alias("slice_size"))
    ahead = Window.partitionBy(*group).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("ahead", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0))).drop("slice_size")
    inside = Window.partitionBy(*group, slice_).orderBy(order)
    return rows.withColumn("inside", F.sum("size").over(inside)).join(sums, [*group, slice_]).withColumn(
        "sent", F.col("ahead") + F.col("inside")
    )


def cutoffs(sizes: DataFrame, weights: tuple[float, ...], share: float, epochs: int) -> DataFrame:
    """Each source's size, target and, for every epoch, the last position taken (-1 for none).

    ``sizes`` holds ``source``, ``size`` and ``position`` of each document.
    """
    sources = targets(sizes, weights, share, epochs).withColumn("source_no", F.xxhash64(F.col("source").isNull(), "source"))
    sources = stored(sources, "mix-targets")
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    rows = sizes.select(
        F.xxhash64(F.col("source").isNull(), "source").alias("source_no"),
        "position",
        "size",
        F.shiftright("position", 51).alias("slice"),
    )
    sent = _running(rows, ["source_no"], "slice", "position").select("source_no", "position", "size", "sent")
    offers = (
        sent.join(sources.where("target > 0"), "source_no")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("finish", (F.col("epoch") * F.col("source_size") + F.col("sent")) / F.col("target"))
        .withColumn("moment", F.least(F.floor(F.col("finish") * SLICES), F.lit(4 * SLICES)))
        .select("source_no", "position", "epoch", "size", "finish", "moment")
    )
    offers = stored(offers, "mix-offers")
    # The range-sorted offers are cut where the running total meets the budget:
    # first the moment in which that happens, then the finish time within it.
    moments = offers.groupBy("moment").agg(F.sum("size").alias("size"))
    moments = moments.withColumn("upto", F.sum("size").over(Window.orderBy("moment")))
    last = moments.where(F.col("upto") >= budget * (1 - 1e-12)).orderBy("moment").first()
    if last:
        final = offers.where(F.col("moment") == last["moment"])
        final = final.withColumn("upto", last["upto"] - last["size"] + F.sum("size").over(Window.partitionBy("moment").orderBy("finish")))
        end = final.where(F.col("upto") >= budget * (1 - 1e-12)).agg(F.min("finish")).first()[0]
        offers = offers.where(F.col("finish") <= end)
    taken = offers.groupBy("source_no").agg(
        *[F.max(F.when(F.col("epoch") == e, F.col("position"))).alias(f"last_{e}") for e in range(epochs)]
    )
    ends = F.array(*[F.coalesce(F.col(f"last_{e}"), F.lit(-1)) for e in range(epochs)])
    return sources.join(taken, "source_no", "left").select("source", "source_size", "target", ends.alias("ends"))


def _times(position: Column, epochs: int) -> Column:
    """How often a document is taken."""
    return reduce(lambda a, b: a + b, [(position <= F.get("ends", F.lit(e))).cast("int") for e in range(epochs)])


def sized(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    return docs.select(
        F.col(key).alias("doc_id"), F.col(source).alias("source"), _size(text).alias("size"), _position(key, text).alias("position")
    )


def mix_report(
    spark: SparkSession, folder: str, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, epochs: int = 2
) -> DataFrame:
    """For every document: its size, its source's size and target, and the words that the mix takes of it."""
    sizes = stored(sized(load(spark, folder, "documents")), "mix-sizes")
    ends = cutoffs(sizes, weights, share, epochs).withColumnRenamed("source", "of")
    return sizes.join(ends, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times(F.col("position"), epochs)).alias("taken"), "source"
    )


def mix_documents(
    spark: SparkSession, docs: DataFrame, folder: str, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, epochs: int = 2
) -> DataFrame:
    """The mixed documents; one that is taken twice appears twice. Texts are not shuffled."""
    sizes = stored(sized(docs), "mix-sizes")
    ends = cutoffs(sizes, weights, share, epochs).select(F.col("source").alias("of"), "ends")
    rows = docs.select(F.struct("*").alias("doc"), _position("doc_id", "text").alias("position"), F.col("source").alias("from"))
    rows = rows.join(ends, F.col("from").eqNullSafe(F.col("of")))
    return rows.withColumn("copy", F.explode(F.array_repeat(F.lit(1), _times(F.col("position"), epochs)))).select("doc.*")
