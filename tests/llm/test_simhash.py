import random
import re

import xxhash

from contactflow.llm.components import components
from contactflow.llm.simhash import keep_one_of_each_group, links, near_duplicates

WORDS = [f"w{i}" for i in range(60)]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one", "ÄB c", "äB C"]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice([30, 200, 600]))]
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fp long")
    prints = [plain_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 2]
    assert any(0 < bin(prints[i] ^ prints[j]).count("1") for i, j in near)
    want = smallest_reachable(range(len(texts)), near)
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in range(len(texts))}
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(want.values())) and all(r.fp == r.doc_id for r in kept)


def test_links_connect_random_fingerprints_within_two_bits(spark):
    rng = random.Random(7)
    values = {0, -1, -(2**63)}
    for _ in range(40):
        v = rng.getrandbits(64) - 2**63
        values |= {v}
        for _ in range(3):
            v ^= (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))
            values |= {v}
    got = [tuple(r) for r in links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()]

    def apart(a, b):
        return bin((a ^ b) % 2**64).count("1")

    assert all(apart(a, b) <= 2 for a, b in got)
    values = sorted(values)
    near = [(a, b) for a in values for b in values if a < b and apart(a, b) <= 2]
    assert smallest_reachable(values, got) == smallest_reachable(values, near)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(0, 120)]
    star = [(500, i) for i in range(501, 560)] + [(600, 500), (7000, 7000)]
    wild = [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    edges = chain + star + wild
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: r for n, r in smallest_reachable({x for e in edges for x in e}, edges).items() if n in nodes}


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
