"""A Merkle tree over the rows of a document table, with a proof for every row.

Each row's digest is a leaf. Within a source, runs of ``FAN`` neighbouring nodes
are hashed into one, level by level, until one is left; the sources' last nodes
are hashed in the same way into the root. Every run is stored with a link to its
parent. A recursive query climbs from each leaf to the root: it takes the other
digests of each run along and hashes again what it climbed from, so that a
changed row shows by its root.

No join key grows with the data: above ``BLOCK`` levels a run is stored once for
each block of leaves below it, so at most FAN ** BLOCK leaves meet at one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow.llm.storage import stored
from contactflow.tables import load

FAN = 3  # neighbouring nodes that are hashed into one
BLOCK = 7  # levels up to which a run is stored once
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Digests are hashed as hexadecimal text but carried as bytes, 32 each.
CLIMB = """
WITH RECURSIVE climb (leaf, tree, block, level, node, digest, others) MAX RECURSION LEVEL 1000 AS (
  SELECT leaf, tree, block, 0, node, digest, X'' FROM {leaves}
  UNION ALL
  SELECT leaf, tree, block, level + 1, parent, unhex(sha2(lower(hex(concat(before, digest, after))), 256)), concat(before, after)
  FROM (
    SELECT c.leaf, c.tree, c.block, c.level, r.parent, c.digest,
           substring(r.nodes, 1, 32 * int(c.node % {fan})) AS before, substring(r.nodes, 32 * int(c.node % {fan}) + 33) AS after
    FROM climb c JOIN {runs} r
      ON c.tree = r.tree AND c.block = r.block AND c.level = r.level AND c.node div {fan} = r.run
  )
)
SELECT leaf, array_sort(collect_list(struct(level, others, digest))) AS way FROM climb GROUP BY leaf
"""


def row_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each written as its byte count, a colon and its value, or ``-`` if null."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def laid_out(rows: DataFrame) -> DataFrame:
    """Leaves with the number of their ``tree`` (one for each source, null first), their ``node`` in it and its ``size``.

    ``rows`` holds ``leaf`` (a number of its own for each row), ``doc_id``,
    ``source`` and digests. All tasks share one sorted order, so that a large
    source is spread over many; only counts for each task are added up.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")
    order = ["name", "doc_id", "digest", "leaf"]
    spread = rows.select("*", name).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(spread.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "leaves")
    parts = placed.groupBy("part", "name").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    of_name, before = Window.partitionBy("name"), Window.unboundedPreceding
    parts = parts.select(
        "*",
        F.coalesce(F.sum("held").over(of_name.orderBy("part").rowsBetween(before, -1)), F.lit(0)).alias("earlier"),
        F.sum("held").over(of_name).alias("size"),
        (F.min("part").over(of_name) == F.col("part")).cast("long").alias("begins"),
    )
    # names that begin in a task are numbered after those of all earlier tasks
    tasks = parts.groupBy("part").agg(F.sum("begins").alias("begun"))
    tasks = tasks.select("part", F.coalesce(F.sum("begun").over(Window.orderBy("part").rowsBetween(before, -1)), F.lit(0)).alias("trees"))
    number = F.col("trees") + F.sum("begins").over(Window.partitionBy("part").orderBy("name")) - 1
    parts = parts.join(tasks, "part").withColumn("number", F.when(F.col("begins") == 1, number))
    parts = parts.withColumn("tree", F.max("number").over(of_name)).select("part", "name", "first", "earlier", "size", "tree")
    return placed.join(parts, ["part", "name"]).withColumn("node", F.col("place") - F.col("first") + F.col("earlier")).drop("name", "place", "first", "earlier")


def next_level(nodes: DataFrame, purpose: str) -> DataFrame:
    """Runs of ``FAN`` neighbours: ``run``, the digests of its ``nodes`` in order, 32 bytes each, and their common ``digest``."""
    held = F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("node", "digest"))), lambda x: x["digest"]))
    runs = nodes.groupBy("tree", "size", F.expr(f"node div {FAN}").alias("run")).agg(held.alias("held"))
    return stored(runs.select("tree", "size", "run", F.unhex("held").alias("nodes"), F.sha2("held", 256).alias("digest")), purpose)


def hashed(leaves: DataFrame) -> tuple[DataFrame, DataFrame, str | None]:
    """All runs of the tree over ``leaves``, the last node of each source (``tree``, ``subroot``) and the root, null without rows."""
    blocks = F.ceil(F.col("size") / FAN**BLOCK)
    largest = leaves.agg(F.max("size")).first()[0] or 0
    rows, tops, level = [], [], 0
    nodes = leaves.select("tree", "size", "node", "digest")
    while True:
        width = F.ceil(F.col("size") / FAN**level)  # nodes of the tree on this level
        tops.append(nodes.where(width == 1).select("tree", "size", "digest", F.lit(level).alias("depth")))
        if largest <= FAN**level:
            break
        runs = next_level(nodes.where(width > 1), f"level-{level}")
        above = level + 1 - BLOCK
        if above > 0:
            last = F.least((F.col("run") + 1) * FAN**above, blocks) - 1
            block = F.explode(F.sequence(F.col("run") * FAN**above, last))
        else:
            block = F.expr(f"run div {FAN**-above}")
        parent = F.when(F.ceil(F.col("size") / FAN ** (level + 1)) == 1, F.col("tree")).otherwise(F.col("run"))
        rows.append(runs.select("tree", block.alias("block"), F.lit(level).alias("level"), "run", parent.alias("parent"), "nodes"))
        nodes, level = runs.select("tree", "size", F.col("run").alias("node"), "digest"), level + 1
    top = tops[0]
    for more in tops[1:]:
        top = top.unionAll(more)
    top = stored(top, "subroots")
    count, level = top.count(), 0
    nodes = top.select(F.lit(0).alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("node"), "digest")
    below = top.select("tree", "depth", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    while count > FAN**level:
        runs = next_level(nodes, f"top-level-{level}")
        reached = below.withColumn("run", F.expr(f"tree div {FAN ** (level + 1)}")).join(runs.select("run", "nodes"), "run")
        rows.append(reached.select("tree", "block", (F.col("depth") + level).alias("level"), "run", F.col("run").alias("parent"), "nodes"))
        nodes, level = runs.select("tree", "size", F.col("run").alias("node"), "digest"), level + 1
    root = nodes.first()
    every = rows[0] if rows else leaves.sparkSession.createDataFrame([], "tree long, block long, level int, run long, parent long, nodes binary")
    for more in rows[1:]:
        every = every.unionAll(more)
    return stored(every, "runs"), top.select("tree", F.col("digest").alias("subroot")), root and root["digest"]


def climb(leaves: DataFrame, runs: DataFrame, digest: str) -> DataFrame:
    """For each ``leaf``, the root hashed again from the column ``digest`` and the SHA-256 of the other digests on its way."""
    spark, limit = leaves.sparkSession, "spark.sql.cteRecursionRowLimit"
    start = F.when(F.col("size") == 1, F.col("tree")).otherwise(F.col("node"))
    start = leaves.select("leaf", "tree", F.expr(f"node div {FAN**BLOCK}").alias("block"), start.alias("node"), F.unhex(digest).alias("digest"))
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")  # the query ends at the root of each leaf
    try:
        ways = spark.sql(CLIMB.replace("{fan}", str(FAN)), leaves=start, runs=runs)
        others = F.aggregate("way", F.lit(""), lambda text, step: F.concat(text, F.lower(F.hex(step["others"]))))
        root = F.lower(F.hex(F.element_at("way", -1)["digest"]))
        return stored(ways.select("leaf", F.sha2(others, 256).alias("proof_sha256"), root.alias("folded_root")), "proofs")
    finally:
        if before is None:
            spark.conf.unset(limit)
        else:
            spark.conf.set(limit, before)


def audit(docs: DataFrame, received: Column) -> DataFrame:
    """Check every row's text as ``received`` against the manifest of ``docs``.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``,
    ``folded_root`` and ``verified``. Null fields have a mark of their own;
    rows that repeat are leaves of their own.
    """
    rows = docs.select(*FIELDS).withColumn("digest", row_digest()).withColumn("got", received)
    got = F.when(F.col("got").eqNullSafe(F.col("text")), F.col("digest")).otherwise(row_digest(text=F.col("got")))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("leaf"), "doc_id", "source", "digest", got.alias("received")), "digests")
    leaves = stored(laid_out(rows), "leaves-in-trees")
    runs, subroots, root = hashed(leaves)
    # a source may hold most rows, so its last node is joined by task and source
    last = leaves.select("part", "tree").distinct().join(subroots, "tree")
    found = leaves.join(last, ["part", "tree"]).join(climb(leaves, runs, "received"), "leaf")
    root = F.lit(root).cast("string")
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, of which about half arrive without their line breaks."""
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return audit(load(spark, folder, "documents"), joined)
