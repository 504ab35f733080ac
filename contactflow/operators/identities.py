"""Person identities across enriched runs: connected components of shared keys.

Rows are linked when they share a normalised email, a directory id or a
profile link. The links form a bipartite graph of rows and keys; every row
starts labelled with itself, and each round takes, per key, the smallest
label of its rows, then, per row, the smallest label of its keys, and then
the label of the row its label names (pointer jumping, so long chains of
links collapse in a logarithmic number of rounds). Both steps
are aggregations with map-side combine, so a key shared by a third of all rows
still sends one partial minimum per partition through the shuffle, and the
rows-to-keys join relies on adaptive skew splitting. Each round's labels are
checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import text as T

MAX_ROUNDS = 100


def identity_keys(enriched: DataFrame) -> DataFrame:
    """``(run_id, ord, key)`` edges: email key, directory id and profile link of each row."""
    email = F.lower(T.strip("email"))
    link = T.strip("person_linkedin_url")
    keys = F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(F.col("person_id").isNotNull(), F.concat(F.lit("p:"), F.col("person_id").cast("string"))),
        F.when(link != "", F.concat(F.lit("l:"), link)),
    )
    edges = enriched.select("run_id", "ord", F.explode(keys).alias("key"))
    return edges.filter(F.col("key").isNotNull()).distinct()


def resolve_person_identities(enriched: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Per row, the smallest ``(run_id, ord)`` of its component and the component size."""
    nodes = enriched.select("run_id", "ord").distinct()
    edges = tables.materialize(identity_keys(enriched))
    labels = tables.materialize(nodes.select("run_id", "ord", F.struct("run_id", "ord").alias("label")))
    for _ in range(max_rounds):
        key_labels = edges.join(labels, ["run_id", "ord"]).groupBy("key").agg(F.min("label").alias("klabel"))
        from_keys = edges.join(key_labels, "key").groupBy("run_id", "ord").agg(F.min("klabel").alias("klabel"))
        stepped = labels.join(from_keys, ["run_id", "ord"], "left").select(
            "run_id",
            "ord",
            F.least(F.col("label"), F.coalesce(F.col("klabel"), F.col("label"))).alias("label"),
            F.col("label").alias("_before"),
        )
        # Pointer jumping: take the label of the row named by the label, so a
        # chain of links collapses in a logarithmic number of rounds.
        named = stepped.select(F.struct("run_id", "ord").alias("label"), F.col("label").alias("_jump"))
        updated = (
            stepped.join(named, "label", "left")
            .select(
                "run_id",
                "ord",
                F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"),
                "_before",
            )
            .withColumn("_moved", F.col("label") < F.col("_before"))
            .drop("_before")
        )
        updated = tables.materialize(updated)
        moved = updated.filter("_moved").limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            break
    else:
        raise RuntimeError(f"identity labels still changing after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "run_id",
        "ord",
        F.col("label.run_id").alias("cluster_run_id"),
        F.col("label.ord").alias("cluster_ord"),
        F.col("size").cast("bigint"),
    )


def resolve_person_identities_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_person_identities(tables.load(spark, root, "enriched_contacts"))
