import zlib
from hashlib import sha256

import pytest

from contactflow.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_digest(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, paths):
    """The last node; ``paths`` gets the other digests of each leaf's runs."""
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            run = nodes[at // 3 * 3 : at // 3 * 3 + 3]
            for i in members[at]:
                paths[i].append((run[: at % 3], run[at % 3 + 1 :]))
        members = [sum(members[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(row)
    held = []
    for _, own in sorted(sources.items()):
        own.sort(key=lambda r: (r[0], leaf_digest(r)))
        paths = [[] for _ in own]
        held.append((own, paths, tree([leaf_digest(r) for r in own], paths)))
    above = [[] for _ in held]
    root = tree([subroot for *_, subroot in held], above)
    out = []
    for (own, paths, subroot), rest in zip(held, above):
        for row, path in zip(own, paths):
            changed = zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None
            folded = leaf_digest((*row[:4], row[4].replace("\n", "") if changed else row[4]))
            for left, right in path + rest:
                folded = digest("".join([*left, folded, *right]))
            proof = digest("".join("".join(left + right) for left, right in path + rest))
            out.append((row[0], leaf_digest(row), subroot, root, proof, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("block", [1, 7])
def test_proofs_match_a_plain_tree(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    # rows made up for the test: one source holds most, some hold one, some values are missing, some rows repeat
    names = [None, "", "a", "é", "Z", "b1", "b2", "b3", "b4", "b5", "b6"]
    rows = [(i, "hot" if i % 3 else names[i % 11], "en" if i % 5 else None, i * 7, f"é {i}\nline\n" if i % 4 else f"{i}") for i in range(140)]
    rows += [(500, "lone", None, None, None), (501, "hot", "en", 1, ""), (7, "hot", "de", 2, "\n")] + [(600, "a", "en", 1, "copy\n")] * 3
    schema = "doc_id long, source string, lang string, n_chars long, text string, leaf string"
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(*r, "x") for r in rows], schema).repartition(4).write.parquet(path)
    got = manifest.audit_report(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_few_rows(spark, tmp_path):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    for n in (0, 1):
        rows = [(i, "s", "en", 1, "a\nb") for i in range(n)]
        folder = tmp_path / str(n)
        spark.createDataFrame(rows, schema).write.parquet(str(folder / "documents.parquet"))
        got = [tuple(r) for r in manifest.audit_report(spark, str(folder)).collect()]
        assert got == (expected(rows) if rows else [])
