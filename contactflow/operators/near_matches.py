"""Directory people for speakers that exact matching misses, by a slightly different name.

A similarity join on edit distance within companies, without comparing all
people of a company: two names at most ``k`` edits apart become equal after
deleting up to ``k`` characters from each, so both sides emit these shortened
forms and meet on company and form. The number of forms grows with the square
of the length; long names instead share one of ``k + 1`` pieces, shifted by at
most ``k`` characters. Every pair that meets is then measured.

A name has about a hundred forms, so these travel as two numbers, a hash of the
form and one of the name, and both sides are shuffled: the size of the tables
does not tell how large the forms become. The names join the pairs afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import tables
from contactflow.functions import text as T
from contactflow.operators.keep import distinct_rows
from contactflow.operators.matching import match_people, name_key

LONG_NAME = 60  # characters from which names are compared by pieces


def shortened(name: Column, k: int) -> Column:
    """``name`` and all its forms with up to ``k`` characters deleted."""
    forms = last = F.array(name)
    for _ in range(k):
        cut = lambda s: F.transform(
            F.filter(F.sequence(F.lit(1), F.length(s) + 1), lambda i: i <= F.length(s)),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))),
        )
        last = F.array_distinct(F.flatten(F.transform(last, cut)))
        forms = F.concat(forms, last)
    return F.array_distinct(forms)


def pieces(name: Column, k: int, searching: bool) -> Column:
    """The ``k + 1`` pieces of a name with its length, or all that a name within ``k`` edits could have where ``searching``."""
    reach = F.sequence(F.lit(-k), F.lit(k)) if searching else F.array(F.lit(0))

    def piece(length: Column, n: Column, shift: Column) -> Column:
        start, end = F.floor(length * n / (k + 1)), F.floor(length * (n + 1) / (k + 1))
        held = F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int"))
        # a start before the text would count from its end
        return F.when(start + shift >= 0, F.concat_ws("|", length.cast("string"), n.cast("string"), held))

    every = F.transform(
        reach,
        lambda d: F.transform(F.sequence(F.lit(0), F.lit(k)), lambda n: F.transform(reach, lambda shift: piece(F.length(name) + d, n, shift))),
    )
    return F.array_compact(F.array_distinct(F.flatten(F.flatten(every))))


def _name_id() -> Column:
    return F.xxhash64("website", "name_key")


def _forms(people: DataFrame, k: int, searching: bool, name_id: str) -> DataFrame:
    """The id of each name of a company, once for each form of the name, as a hash with the company's."""
    size, none = F.length("name_key"), F.array().cast("array<string>")
    # names up to k apart differ in length by at most k, so both kinds overlap there
    short = F.when(size <= LONG_NAME + k, shortened(F.col("name_key"), k)).otherwise(none)
    long = F.when(size >= LONG_NAME, pieces(F.col("name_key"), k, searching)).otherwise(none)
    rows = people.select("website", _name_id().alias(name_id), F.explode(F.concat(short, long)).alias("_form"))
    return rows.select(name_id, F.xxhash64("website", "_form").alias("_form"))


def near_match_people(speaker_rows: DataFrame, directory: DataFrame, max_distance: int = 2) -> DataFrame:
    """The closest directory person for each speaker without an exact match.

    Both companies must give the same guessed website, and the normalised full
    names may be ``max_distance`` edits apart. The smallest distance wins, then
    the smallest ``person_id``. Returns ``run_id, ord, person_id, distance``.
    """
    speakers = distinct_rows(speaker_rows.select("run_id", "ord", "speaker_first_name", "speaker_last_name", "company_name"))
    matched = match_people(speaker_rows, directory).select("run_id", "ord")
    missed = speakers.join(matched, ["run_id", "ord"], "left_anti").select(
        "run_id", "ord", name_key("speaker_first_name", "speaker_last_name").alias("name_key"), T.guess_website("company_name").alias("website")
    )
    missed = missed.where("name_key != '' and website != ''")
    # a name is compared once for each company, however many rows hold it
    asked = missed.select("website", "name_key").distinct()
    people = directory.select("person_id", name_key("first_name", "last_name").alias("name_key"), T.guess_website("organization.name").alias("website"))
    people = people.where("name_key != '' and website != ''").groupBy("website", "name_key").agg(F.min("person_id").alias("person_id"))
    known = _forms(people, max_distance, False, "_known")
    met = _forms(asked, max_distance, True, "_asked").join(known.hint("merge"), "_form").select("_asked", "_known").distinct()
    # names that share an id by chance meet here too and are told apart by the comparison
    named = people.select(_name_id().alias("_known"), F.col("website").alias("_website"), F.col("name_key").alias("_name"), "person_id")
    pairs = asked.withColumn("_asked", _name_id()).join(met, "_asked").join(named, "_known").where("website = _website")
    distance = F.levenshtein("name_key", "_name", max_distance)
    best = pairs.select("website", "name_key", F.struct(distance.alias("distance"), "person_id").alias("found")).where("found.distance >= 0")
    best = best.groupBy("website", "name_key").agg(F.min("found").alias("found"))
    return missed.join(best, ["website", "name_key"]).select("run_id", "ord", "found.person_id", "found.distance")


def near_match_people_job(spark: SparkSession, root: str) -> DataFrame:
    return near_match_people(tables.load(spark, root, "speaker_rows"), tables.load(spark, root, "directory_people"))
