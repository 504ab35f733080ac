"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.storage import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    ``links`` has two columns of one ordered type; direction, repeats and loops
    do not matter. Each round moves every node's larger neighbours, then its
    smaller ones, to the smallest neighbour, until only stars are left; the
    number of rounds grows with the logarithm of the component's size. Each
    node's smallest neighbour is a partial aggregate and the links join it by
    node, so a node with very many links is never gathered in one task.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest_neighbour(both).withColumn("low", F.least("a", "low"))
        # a link (a, b) with a > b hangs the larger end a below the lowest neighbour of b
        large = edges.join(low.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b")).distinct()
        large = stored(large, "links")
        low = _smallest_neighbour(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        edges = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
