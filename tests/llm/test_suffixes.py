import hashlib
import random
from collections import Counter

from contactflow.llm.suffixes import repeated_bytes_report


def plain(texts, size):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def test_removed_bytes_match_brute_force(spark, tmp_path):
    rng = random.Random(8)

    def noise(n):
        return "".join(rng.choices("abcdé 漢", k=n))

    a, b = noise(70), noise(45)
    texts = [None, "", "short", noise(300), "x" * 130, noise(40) + a + noise(60), a[5:] + noise(90) + b, noise(33) + b + a[:50], a, a]
    texts += [noise(20) + a[i : i + 44] + noise(20) for i in range(12)]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for size in (40, 54):
        got = {r.doc_id: tuple(r)[1:] for r in repeated_bytes_report(spark, str(tmp_path), size).collect()}
        assert got == dict(enumerate(plain(texts, size)))
