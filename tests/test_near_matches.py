"""Near matches against a comparison of every speaker with every person."""

from __future__ import annotations

import os
import random

import pytest

from contactflow import tables
from contactflow.functions import text as T
from contactflow.operators.matching import match_people, name_key
from contactflow.operators.near_matches import near_match_people


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def every_pair(speakers, directory, k):
    matched = {(r.run_id, r.ord) for r in match_people(speakers, directory).collect()}
    asked = speakers.select("run_id", "ord", name_key("speaker_first_name", "speaker_last_name").alias("n"), T.guess_website("company_name").alias("w")).collect()
    known = {}
    for r in directory.select("person_id", name_key("first_name", "last_name").alias("n"), T.guess_website("organization.name").alias("w")).collect():
        if r.n and r.w:
            known.setdefault(r.w, []).append((r.n, r.person_id))
    out = set()
    for r in asked:
        if r.n and r.w and (r.run_id, r.ord) not in matched:
            near = min(((distance(r.n, n), p) for n, p in known.get(r.w, ()) if abs(len(n) - len(r.n)) <= k), default=(k + 1, 0))
            if near[0] <= k:
                out.add((r.run_id, r.ord, near[1], near[0]))
    return out


@pytest.mark.parametrize("k", [0, 1, 2])
def test_misspelt_names_in_one_large_company(spark, k):
    rng = random.Random(k)
    # names made up for the test: short, long, with other scripts, and a few edits apart

    def edited(name):
        letters = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "é", "漢"])
        return "".join(letters)

    base = ["Ann Lee", "Bo", "Jörg Müller", "Maria del Carmen Fernández", "A" * 30 + " " + "b" * 29, "ab " * 21 + "c", "Q " + "long name " * 9, "漢字 かな"]
    companies = ["Hot Company LLC", "hot company", "Other Inc", None, "  "]
    people = [(i, edited(rng.choice(base)), "", (rng.choice(companies[:3]), None)) for i in range(200)] + [(900, None, None, None), (901, "No", "Firm", None)]
    rows = [(0, i, edited(rng.choice(base)), None, rng.choice(companies)) for i in range(200)]
    directory = spark.createDataFrame(people, "person_id long, first_name string, last_name string, organization struct<name: string, primary_domain: string>")
    speakers = spark.createDataFrame(rows + rows[:20], "run_id long, ord long, speaker_first_name string, speaker_last_name string, company_name string")
    got = near_match_people(speakers, directory, k).collect()
    want = every_pair(speakers, directory, k)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    inputs = tables.load(spark, root, "speaker_rows"), tables.load(spark, root, "directory_people")
    got = near_match_people(*inputs).collect()
    assert {tuple(r) for r in got} == every_pair(*inputs, 2) and len(got) == len({(r.run_id, r.ord) for r in got})


def test_forms_of_names_are_never_broadcast(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = near_match_people(tables.load(spark, root, "speaker_rows"), tables.load(spark, root, "directory_people"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_form#" in plan and "BroadcastHashJoin [_form#" not in plan
