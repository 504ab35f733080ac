"""Repeated passages inside documents, by MinHash banding of paragraphs.

Texts are cut at line breaks and sentence ends, so a passage is found wherever
it was pasted. Paragraphs whose MinHash bands collide are compared by the exact
Jaccard similarity of their word shingles, similar ones form clusters, and of
each cluster only the first occurrence stays. Lone short repeats, such as a
common closing line, are left alone.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from contactflow.llm.components import components
from contactflow.llm.storage import stored
from contactflow.tables import load

SHINGLE = 5  # words
SIMILAR = 0.8  # Jaccard similarity of two paragraphs' shingles
BLOCK = 128  # paragraphs on each side of a block of comparisons
SLOTS = 1 << 25  # bits of the table that tells most unrepeated paragraphs
LEAST_PARAGRAPH = 10  # words; shorter ones are compared together with their neighbours
LEAST_PASSAGE = 20  # words of neighbouring repeated paragraphs that make a passage
PARAGRAPH = re.compile(r"[^\n]*?(?:[.!?…。！？][\"'”’»)\]]*(?=\s)|\n|\Z)\s*", re.S)


def bands_for(similar: float, rows: int = 2, recall: float = 0.98) -> int:
    """The fewest bands of ``rows`` MinHash values that let ``recall`` of the pairs at ``similar`` collide."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similar**rows))


def paragraphs(text: str | None) -> list[str]:
    """The text in pieces that join to it again; each ends with its white space."""
    return [p for p in PARAGRAPH.findall(text or "") if p]


def shingles(words: list[np.ndarray]) -> pa.Array:
    """Distinct 32-bit hashes of each paragraph's word shingles, ascending, from the hashes of its words."""
    if not words:
        return pa.array([], pa.binary())
    sizes, flat = np.array([len(w) for w in words]), np.concatenate(words)
    mixed, whole = flat.copy(), np.ones(len(flat), bool)
    for k in range(1, SHINGLE):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + np.roll(flat, -k)
        whole[np.cumsum(sizes) - k] = False  # a shingle must not reach into the next paragraph
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    owner = np.repeat(np.arange(len(sizes), dtype="u8"), sizes)
    found = np.unique((owner[whole] << np.uint64(32)) | (mixed[whole] >> np.uint64(32)))
    ends = np.cumsum(np.bincount((found >> np.uint64(32)).astype("i8"), minlength=len(sizes))) * 4
    offsets = np.concatenate([[0], ends]).astype("i4")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(found.astype("<u4"))])


def band_keys(sets: list[bytes], bands: int, rows: int = 2) -> np.ndarray:
    """The band keys of every paragraph in turn: mixed groups of the smallest values of seeded permutations."""
    hashes = np.frombuffer(b"".join(sets), "<u4").astype("u8")
    starts = np.cumsum([0] + [len(s) // 4 for s in sets[:-1]])
    keys = np.repeat(np.arange(1, bands + 1, dtype="u8")[None], len(sets), axis=0)
    for n in range(bands * rows):
        mixed = (hashes + np.uint64((n + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        low = np.minimum.reduceat(mixed * np.uint64(0x94D049BB133111EB), starts)
        key = (keys[:, n // rows] ^ low) * np.uint64(0x9E3779B97F4A7C15)
        keys[:, n // rows] = key ^ (key >> np.uint64(31))
    return keys.ravel().view("i8")


def short_runs(sizes: list[int]) -> list[tuple[int, int]]:
    """First and last places of the shortest runs of ``LEAST_PARAGRAPH`` words that begin or end with a shorter paragraph.

    Whatever stands around a passage of that many words, those of its runs that
    lie inside it cover all its short paragraphs.
    """
    found = set()
    for n, size in enumerate(sizes):
        if 0 < size < LEAST_PARAGRAPH:
            for step, stop in ((1, len(sizes)), (-1, -1)):
                words = 0
                for end in range(n, stop, step):
                    words += sizes[end]
                    if words >= LEAST_PARAGRAPH:
                        found.add((min(n, end), max(n, end)))
                        break
    return sorted(found)


def _long_paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph of ``LEAST_PARAGRAPH`` words or more: ``doc_id``, ``at``, ``unit`` (hash of its words), ``shingles``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 128):
                batch = whole.slice(start, 128)
                ids, at, units, sets = [], [], [], []
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for n, paragraph in enumerate(paragraphs(text.as_py())):
                        words = paragraph.encode().lower().split()
                        if len(words) >= LEAST_PARAGRAPH:
                            ids.append(key)
                            at.append(n)
                            units.append(xxh64_intdigest(b" ".join(words)))
                            sets.append(np.fromiter(map(xxh64_intdigest, words), "u8", len(words)))
                columns = [pa.array(ids, pa.int64()), pa.array(at, pa.int32()), pa.array(np.array(units, "u8").view("i8"))]
                yield pa.record_batch([*columns, shingles(sets)], names=["doc_id", "at", "unit", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, at int, unit long, shingles binary")


def _places(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at``, ``until``, ``unit`` and ``beside`` of all long paragraphs and of all runs with short ones.

    If a long paragraph begins or ends a run, ``beside`` is its unit and
    ``unit`` stands for the short ones and their side; else ``beside`` is null.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 128):
                batch = whole.slice(start, 128)
                ids, at, until, units, beside = [], [], [], [], []
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    pieces = [p.encode().lower().split() for p in paragraphs(text.as_py())]
                    sizes = [len(p) for p in pieces]
                    long = {n: xxh64_intdigest(b" ".join(p)) for n, p in enumerate(pieces) if sizes[n] >= LEAST_PARAGRAPH}
                    runs = short_runs(sizes)
                    for first, last in runs:
                        side = 1 if last in long else 2 if first in long else 0
                        short = pieces[first + (side == 2) : last + (side != 1)]
                        units.append(xxh64_intdigest(b" ".join([w for p in short for w in p]), side))
                        beside.append(long[last] if side == 1 else long[first] if side == 2 else None)
                    ids += [key] * (len(runs) + len(long))
                    at += [r[0] for r in runs] + list(long)
                    until += [r[1] for r in runs] + list(long)
                    units += long.values()
                    beside += [None] * len(long)
                columns = [pa.array(ids, pa.int64()), pa.array(at, pa.int32()), pa.array(until, pa.int32())]
                columns += [pa.array(c, pa.uint64()).view(pa.int64()) for c in (units, beside)]
                yield pa.record_batch(columns, names=["doc_id", "at", "until", "unit", "beside"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, at int, until int, unit long, beside long")


def similar_in_block(sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of shingle sets whose exact similarity is ``SIMILAR`` or more."""
    sizes = np.array([len(s) // 4 for s in sets])
    values, flat = np.unique(np.frombuffer(b"".join(sets), "<u4"), return_inverse=True)
    order = np.argsort(flat, kind="stable")
    owner, flat = np.repeat(np.arange(len(sets)), sizes)[order], flat[order]
    both = np.zeros((len(sets), len(sets)), "f4")
    for start in range(0, len(values), 4096):  # so many shingles at a time bound the memory
        part = slice(*np.searchsorted(flat, [start, start + 4096]))
        holds = np.zeros((len(sets), min(4096, len(values) - start)), "f4")
        holds[owner[part], flat[part] - start] = 1
        both += holds @ holds.T
    return np.nonzero(np.triu(both >= SIMILAR * (sizes[:, None] + sizes - both.astype("f8")), 1))


def _remaining_links(members: DataFrame) -> DataFrame:
    """All links ``a``, ``b`` between similar ``members`` (``unit``, ``root``, ``shingles``) of different roots.

    Two similar sets share one of their rarest shingles, if each takes as many
    as it may miss in the other and one more. So only members that share such a
    shingle are compared, which parts texts made from one template by what was
    filled in. Members of the most frequent root of a shingle are compared with
    those of other roots alone. Large groups are dealt into pairs of blocks.
    """
    each = F.explode(F.expr("transform(sequence(1, length(shingles), 4), i -> substring(shingles, i, 4))"))
    held = members.select("unit", "root", each.alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = held.join(counts, "shingle").groupBy("unit", "root").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("all"))
    rarest = F.slice("all", 1, (F.size("all") - F.ceil(F.size("all") * SIMILAR - 1e-6) + 1).cast("int"))
    keys = stored(ranked.select("unit", "root", F.explode(rarest).alias("key")).where("key.n > 1").select("unit", "root", "key.shingle"), "rare-shingles")
    groups = keys.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    groups = groups.groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    groups = groups.select(
        "shingle",
        F.col("main.root").alias("main"),
        F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("others"),
        F.ceil(F.col("main.n") / BLOCK).alias("mains"),
    )
    # blocks of other roots come first and meet every block; those of the main root meet only them
    in_main = F.col("root") == F.col("main")
    own = F.when(in_main, F.col("others") + F.expr("pmod(xxhash64(unit), mains)")).otherwise(F.expr("pmod(xxhash64(unit), others)"))
    last = F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("mains"))
    dealt = keys.join(groups, "shingle").select("unit", "shingle", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    dealt = dealt.where("own != other").select("unit", "shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    blocks = dealt.join(members, "unit").groupBy("shingle", "low", "high").agg(F.collect_list(F.struct("unit", "root", "shingles")).alias("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                units, roots, sets = (block.values.field(n) for n in range(3))
                units, roots = units.to_numpy(), roots.to_numpy()
                a, b = similar_in_block(sets.to_pylist())
                new = roots[a] != roots[b]
                yield pa.record_batch([pa.array(units[a[new]]), pa.array(units[b[new]])], names=["a", "b"])

    return blocks.where(F.size("block") > 1).select("block").mapInArrow(compare, "a long, b long").distinct()


def _marks(keys: DataFrame) -> Broadcast:
    """A table of ``SLOTS`` bits for all tasks, in which every number of the only column of ``keys`` has its bit set."""
    slots = keys.select(F.pmod(keys.columns[0], F.lit(SLOTS)).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    held = slots.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()  # at most SLOTS / 64 rows
    table = np.zeros(SLOTS // 64, "i8")
    table[held["word"].to_numpy("i8")] = held["bits"].to_numpy("i8")
    return keys.sparkSession.sparkContext.broadcast(table)


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` have their bit set: all that the table was made of, and a few others."""
    at = keys % SLOTS
    return (table[at >> 6] >> (at & 63)) & 1 == 1


def similar_units(units: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct paragraphs with a common band and a similarity of ``SIMILAR`` or more.

    Within a colliding band every paragraph is first compared with the smallest
    and the largest unit of the band, which connects groups of copies without
    forming all their pairs. Where that leaves a band in several parts, the
    pairs between the parts are compared too. Bands are aggregated before the
    shuffle and joined by key, so a band that holds very many paragraphs can be
    split; most paragraphs that are alone in a band need no shuffle to meet it.
    """
    bands = bands_for(SIMILAR)

    def banded(wanted: Broadcast | None = None) -> DataFrame:
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    unit, band = np.repeat(batch.column(0).to_numpy(), bands), band_keys(batch.column(1).to_pylist(), bands)
                    if wanted is not None:
                        likely = _marked(wanted.value, band)
                        unit, band = unit[likely], band[likely]
                    yield pa.record_batch([pa.array(unit), pa.array(band)], names=["unit", "band"])

        return units.select("unit", "shingles").mapInArrow(keys, "unit long, band long")

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), "<u4"), np.frombuffer(y.as_py(), "<u4")
                both = len(np.intersect1d(x, y, assume_unique=True))
                close.append(both >= SIMILAR * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(close, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])

    met = banded().groupBy("band").agg(F.min("unit").alias("low"), F.max("unit").alias("high"), F.count("*").alias("n"))
    met = stored(met.where("low < high"), "shared-bands")
    met = stored(banded(_marks(met.select("band"))).join(met, "band"), "paragraph-bands")
    pairs = met.select(F.col("unit").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b")
    pairs = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "paragraph-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("unit")).distinct()
    sets = stored(units.select("unit", "shingles").join(ends, "unit", "left_semi"), "paragraph-shingles")
    left, right = (sets.select(F.col("unit").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    links = pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set").mapInArrow(same, "a long, b long")
    links = stored(links, "paragraph-links")
    # up to three paragraphs have all been compared with each other
    crowded = met.where("n > 3").select("band", "unit").join(components(links).withColumnRenamed("node", "unit"), "unit", "left")
    crowded = crowded.withColumn("root", F.coalesce("root", "unit"))
    parted = crowded.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    members = crowded.join(parted, "band", "left_semi").select("unit", "root").distinct().join(sets, "unit")
    return links.unionByName(_remaining_links(stored(members, "parted-paragraphs")))


def _likely_among(places: DataFrame, units: DataFrame) -> DataFrame:
    """All places of ``units`` and a few others, so that most places need no shuffle."""
    shared = _marks(units)

    @F.pandas_udf("boolean")
    def likely(unit: pd.Series) -> pd.Series:
        return pd.Series(_marked(shared.value, unit.to_numpy()))

    return places.where(likely("unit"))


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeats``: the positions of paragraphs that occur earlier, in this or another document.

    Earlier means a smaller (``doc_id``, position), null ids first. Short
    paragraphs count if a run of ``LEAST_PARAGRAPH`` words around them occurs
    earlier with the same short paragraphs and the same or a similar long one.
    ``source_ids`` lists the documents that keep the first occurrences.
    """
    first = F.min(F.struct("doc_id", "at", F.col("at").alias("until"))).alias("first")
    units = _long_paragraphs(docs).groupBy("unit").agg(first, F.count("*").alias("n"), F.first("shingles").alias("shingles"))
    units = stored(units, "paragraphs")
    roots = components(similar_units(units)).withColumnRenamed("node", "unit")
    linked = units.select("unit", "first").join(roots, "unit")
    firsts = linked.groupBy("root").agg(F.min("first").alias("kept"))
    near = linked.join(firsts, "root").select("unit", "kept")
    alone = units.where("n > 1").join(roots, "unit", "left_anti").select("unit", F.col("first").alias("kept"))
    known = stored(near.unionByName(alone), "repeated-paragraphs")
    places = stored(_places(docs), "paragraph-places")
    mixed = places.where("beside is not null").join(roots.withColumnRenamed("unit", "beside"), "beside", "left")
    mixed = mixed.select("doc_id", "at", "until", F.xxhash64("unit", F.coalesce("root", "beside")).alias("unit"))
    places = places.where("beside is null").drop("beside").unionByName(mixed)
    again = places.where("at < until").groupBy("unit").count().where("count > 1")
    places = stored(_likely_among(places, again.select("unit").unionByName(known.select("unit"))), "likely-repeats")
    again = places.where("at < until").groupBy("unit").agg(F.min(F.struct("doc_id", "at", "until")).alias("kept"), F.count("*").alias("n"))
    found = places.join(known.unionByName(again.where("n > 1").drop("n")), "unit")
    # a run may overlap its own first occurrence, which stays whole
    own = F.col("kept.doc_id").eqNullSafe(F.col("doc_id"))
    found = found.withColumn("at", F.when(own, F.greatest("at", F.col("kept.until") + 1)).otherwise(F.col("at"))).where("at <= until")
    return found.select("doc_id", "kept", F.explode(F.sequence("at", "until")).alias("at")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("at")).alias("repeats"), F.sort_array(F.collect_set("kept.doc_id")).alias("source_ids")
    )


def without(text: str | None, repeats: list[int] | None) -> tuple[str, int, int]:
    """The text without its repeated passages, the words removed and the number of passages.

    Neighbouring repeated paragraphs form a passage. Fewer than
    ``LEAST_PARAGRAPH`` other words between them do not end it, but stay in the
    text. Passages under ``LEAST_PASSAGE`` words stay.
    """
    pieces, gone, passages = paragraphs(text), set(), 0
    marked, run, size, gap, removed = set(repeats or ()), [], 0, 0, 0
    for n, piece in enumerate([*pieces, None]):
        words = len(piece.encode().split()) if piece is not None else LEAST_PARAGRAPH
        if n in marked:
            run.append(n)
            size, gap = size + words, 0
        elif run:
            gap += words
            if gap >= LEAST_PARAGRAPH:
                if size >= LEAST_PASSAGE:
                    gone.update(run)
                    passages += 1
                    removed += size
                run, size, gap = [], 0, 0
    return "".join(p for n, p in enumerate(pieces) if n not in gone), removed, passages


def _cleaned(docs: DataFrame) -> DataFrame:
    """``doc`` (the input row), its text without repeated passages, and what was removed."""
    found = repeated_paragraphs(docs).withColumnRenamed("doc_id", "found_id")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"))
    rows = rows.join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
    result = T.StructType().add("text", "string").add("n_removed", "long").add("n_passages", "long")

    @F.pandas_udf(result)
    def clean(text: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(t, None if r is None else r.tolist()) for t, r in zip(text, repeats)], columns=result.names)

    return rows.select("doc", "source_ids", F.when(F.col("repeats").isNotNull(), clean("doc.text", "repeats")).alias("clean"))


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the words and passages removed as repeats, and the documents that keep them."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return _cleaned(docs).select(
        "doc.doc_id",
        F.coalesce("clean.n_removed", F.lit(0)).alias("n_removed_words"),
        F.coalesce("clean.n_passages", F.lit(0)).alias("n_passages"),
        F.when(F.col("clean.n_passages") > 0, F.col("source_ids")).alias("source_ids"),
        F.when(F.col("clean.n_passages") > 0, F.col("clean.text")).alias("clean_text"),
    )


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with nothing left go, ``n_chars`` follows the text."""
    rows = _cleaned(docs).where("clean.n_passages is null or clean.n_passages = 0 or trim(clean.text) != ''")
    changed = F.col("clean.n_passages") > 0
    new = {"text": F.col("clean.text"), "n_chars": F.length("clean.text").cast("long")}
    return rows.select(*[(F.when(changed, new[c]).otherwise(F.col("doc")[c]) if c in new else F.col("doc")[c]).alias(c) for c in docs.columns])
