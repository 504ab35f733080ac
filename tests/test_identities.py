"""Identity resolution against a brute-force union-find over the same rows."""

from __future__ import annotations

import os

from contactflow import tables
from contactflow.operators.identities import resolve_person_identities


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in rows:
        node = (r.run_id, r.ord)
        parent.setdefault(node, node)
        keys = []
        email = (r.email or "").strip().lower()
        if email:
            keys.append(("e", email))
        if r.person_id is not None:
            keys.append(("p", r.person_id))
        link = (r.person_linkedin_url or "").strip()
        if link:
            keys.append(("l", link))
        for k in keys:
            if k in owner:
                union(owner[k], node)
            else:
                owner[k] = node
    roots = {n: find(n) for n in parent}
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return sorted((n[0], n[1], roots[n][0], roots[n][1], sizes[roots[n]]) for n in parent)


def test_components_match_union_find(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        enriched = tables.load(spark, os.path.join(data_dir, folder), "enriched_contacts")
        got = sorted(tuple(r) for r in resolve_person_identities(enriched).collect())
        assert got == _brute_force(enriched.collect()), folder


def test_chain_needs_several_rounds(spark):
    # Made-up rows linked in a chain: a-b by email, b-c by id, c-d by link.
    rows = [
        (1, 0, None, "a@x.example", ""),
        (1, 1, 5, " A@X.example", ""),
        (2, 0, 5, "", "https://l.example/in/c"),
        (3, 7, None, None, "https://l.example/in/c "),
        (3, 8, None, "other@x.example", None),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, ord bigint, person_id bigint, email string, person_linkedin_url string")
    got = sorted(tuple(r) for r in resolve_person_identities(df).collect())
    assert got == [(1, 0, 1, 0, 4), (1, 1, 1, 0, 4), (2, 0, 1, 0, 4), (3, 7, 1, 0, 4), (3, 8, 3, 8, 1)]


def test_long_chain_resolves_to_one_identity(spark):
    # Made-up rows: row i shares an email with row i+1 (even i) or a directory id (odd i).
    n = 40
    rows = []
    for i in range(n):
        email = f"e{i // 2}@x.example"
        pid = (i + 1) // 2 + 1000
        rows.append((1, i, pid, email, None))
    df = spark.createDataFrame(rows, "run_id bigint, ord bigint, person_id bigint, email string, person_linkedin_url string")
    got = {(r.cluster_run_id, r.cluster_ord, r.size) for r in resolve_person_identities(df).collect()}
    assert got == {(1, 0, n)}
