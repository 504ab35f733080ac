import math
import random
import zlib
from collections import Counter

from contactflow.llm import language_model
from contactflow.llm.language_model import score_report


def test_base_scores_are_exact_and_the_model_beats_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 40)
    rng = random.Random(6)
    # Two made-up languages with words of their own.
    tongues = [[f"{a}{b}{e}" for a in "kmpt" for b in "aio" for e in ends] for ends in ("en", "os")]
    texts = [None, "", "  \n", "Never seen", "ÄÖ äö KAEN kaen"]
    texts += [" ".join(rng.choice(words) if rng.random() > 0.02 else f"odd{rng.random()}" for _ in range(80)) for words in tongues * 60]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(None, "kaen", False)]
    spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").write.parquet(str(tmp_path / "documents.parquet"))

    def words(text):
        return (text or "").encode().lower().split() + [None]

    out = {i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1 for i, _, _ in rows}
    counts = Counter(w for i, t, _ in rows if not out[i] for w in words(t))
    total, types = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        r, want = got[i], words(text)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (out[i], len(want), total)
        assert r.n_known == sum(w in counts for w in want)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in want), rel_tol=1e-9)
    held = [r for r in got.values() if r.held_out and r.n_tokens > 20]
    assert len(held) > 10 and sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)
