import random

import numpy as np
from xxhash import xxh64_intdigest

from contactflow.llm import passages
from contactflow.llm.components import components
from contactflow.llm.passages import (
    band_keys,
    bands_for,
    drop_repeated_passages,
    paragraphs,
    passage_report,
    repeated_paragraphs,
    shingles,
    similar_units,
    without,
)


def prose(rng, sentences):
    """Sentences of random words, made up for the test."""
    return " ".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(6, 16))) + "." for _ in range(sentences))


def test_paragraphs_join_to_the_text():
    for text in ("", "a", "A b. C d!\n\n e\n", "No end", 'He said "no." Then? \n', "...\n..\n", "3.5 is x.y. z"):
        assert "".join(paragraphs(text)) == text
    assert bands_for(0.8) == 4


def test_pasted_passages_go_once_and_the_rest_stays(spark, tmp_path):
    rng = random.Random(3)
    shared, closing = prose(rng, 8), "The usual closing line of this site has just eleven words."
    texts = [prose(rng, 6) + "\n" + closing for _ in range(30)]
    for i in (4, 9, 12):
        texts[i] = prose(rng, 3) + " word " + shared + " more " + prose(rng, 3)
    long = " ".join(f"x{rng.randrange(10**6)}" for _ in range(80))
    texts[20], texts[21] = long + ".", long.replace(long.split()[40], "changed") + "."
    rows = [(i, t, len(t), "r") for i, t in enumerate(texts)] + [(100, None, 0, "r"), (101, "", 0, None), (None, "Short.", 0, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, repeats string")
    found = {r.doc_id: r for r in repeated_paragraphs(docs).collect()}
    assert set(found[9].source_ids) == {4} and found[21].source_ids == [20]
    clean = {r.doc_id: r for r in drop_repeated_passages(spark, docs, "").collect()}
    core = shared.split(". ")[2]
    assert core in clean[4].text and core not in clean[9].text and core not in clean[12].text
    assert 21 not in clean and clean[20].text == texts[20]
    assert all(clean[i].text == texts[i] and clean[i].repeats == "r" for i in range(30) if i not in (9, 12, 21))
    assert clean[9].n_chars == len(clean[9].text) and {100, 101, None} <= set(clean)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = passage_report(spark, str(tmp_path)).collect()
    assert len(report) == len(rows) and {r.doc_id for r in report if r.n_removed_words} == {9, 12, 21}


def test_each_text_is_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "One text."), (2, "Another text.")], "doc_id long, text string")
    join = drop_repeated_passages(spark, docs, "")._jdf.queryExecution().optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().head()
    sent = join.children().head().schema().simpleString()
    assert sent.count("text:string") == 1, sent


def test_marks_hold_every_key(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 2000)
    table = passages._marks(spark.createDataFrame([(int(k),) for k in keys[:1000]], "band long")).value
    found = passages._marked(table, keys)
    assert found[:1000].all() and found[1000:].sum() < 10


def test_all_similar_pairs_of_a_crowded_band_are_linked(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 16)
    rng = random.Random(5)
    # Made-up sentences from one template: 40 common words, 20 of their own, each with a near copy; one has many copies.
    template, texts = [f"t{n}" for n in range(40)], []
    for n in range(150):
        text = template + [f"w{rng.randrange(10**6)}" for _ in range(20)]
        texts += [text] + [[*text[:k], "changed", *text[k + 1 :]] for k in ([rng.randrange(60)] if n else range(60))]
    sets = shingles([np.array([xxh64_intdigest(w) for w in text], "u8") for text in texts]).to_pylist()
    units = spark.createDataFrame([(n, bytearray(s)) for n, s in enumerate(sets)], "unit long, shingles binary").repartition(4)
    roots = {r.node: r.root for r in components(similar_units(units)).collect()}
    keys, hashes = band_keys(sets, 4).reshape(-1, 4), [set(np.frombuffer(s, "<u4").tolist()) for s in sets]
    similar = 0
    for a in range(len(sets)):
        for b in np.flatnonzero((keys[:a] == keys[a]).any(axis=1)).tolist():
            if len(hashes[a] & hashes[b]) >= 0.8 * len(hashes[a] | hashes[b]):
                similar += 1
                assert roots.get(a, a) == roots.get(b, b)
    assert similar > 300 and len(set(roots.values())) > 100


def test_passages_of_short_sentences_go_once(spark):
    rng = random.Random(8)

    def short(n):
        """Lines of two to five random words, made up for the test."""
        return "".join(" ".join(f"s{rng.randrange(10**6)}" for _ in range(rng.randint(2, 5))) + ".\n" for _ in range(n))

    shared, line = short(16), "One more line.\n"
    texts = [short(9) + shared + short(7), short(4) + shared + short(12), prose(rng, 3) + "\n" + shared + prose(rng, 3), line * 12]
    docs = spark.createDataFrame([(n, t, len(t)) for n, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    clean = {r.doc_id: r.text for r in drop_repeated_passages(spark, docs, "").collect()}
    assert clean == {0: texts[0], 1: texts[1].replace(shared, ""), 2: texts[2].replace(shared, ""), 3: line * 4}


def test_unique_lines_between_repeated_ones_stay(spark):
    opening = "This line opens every list of this site and it has more than twenty words, so that it is a passage by itself.\n"
    closing = "This line closes every list of this site and it has more than twenty words, so that it is a passage by itself.\n"
    lists = ["".join(f"Item {name}{n}.\n" for n in range(40)) for name in "ab"]
    texts = [opening + lists[0] + closing, opening + lists[1] + closing, opening + "Same.\n" + closing, opening + "Same.\n" + closing]
    docs = spark.createDataFrame([(n, t, len(t)) for n, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    clean = {r.doc_id: r.text for r in drop_repeated_passages(spark, docs, "").collect()}
    assert clean == {0: texts[0], 1: lists[1], 2: "Same.\n"}
    twelve = "One two three four five six seven eight nine ten eleven twelve.\n"
    assert without(twelve + "New.\n" + twelve, [0, 2]) == ("New.\n", 24, 1)
    assert without(twelve + lists[0] + twelve, [0, 41]) == (twelve + lists[0] + twelve, 0, 0)
