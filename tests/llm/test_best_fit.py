import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from contactflow.llm.best_fit import arrange, best_configuration, locate, pack, sequence_report
from contactflow.llm.pieces import read_tokenizer


def packed(counts):
    """Number of sequences, after checking that every sequence is filled without gaps and within its room."""
    length = np.repeat(np.arange(len(counts)), counts)
    rank = np.concatenate([np.arange(c) for c in counts])
    sequence, offset = locate(arrange(counts), length, rank)
    order = np.lexsort((offset, sequence))
    sequence, offset, end = sequence[order], offset[order], (offset + length)[order]
    new = np.append(True, np.diff(sequence) > 0)
    assert (offset[new] == 0).all() and (offset[1:][~new[1:]] == end[:-1][~new[1:]]).all() and end.max() < len(counts)
    return int(new.sum())


def test_knapsack_finds_the_dearest_filling():
    prices = np.full(8, -np.inf)
    prices[[2, 3, 5]] = 2.0, 3.5, 5.0
    assert best_configuration(prices, 5) == {2: 1, 3: 1}
    assert best_configuration(prices, 7) == {2: 2, 3: 1}
    assert best_configuration(prices, 1) == {}


def test_sequences_are_gapless_and_few():
    rng = np.random.default_rng(1)
    for _ in range(100):
        counts = rng.integers(0, 9, rng.integers(3, 30)) * rng.integers(0, 2)
        counts[0], counts[1] = 0, 1
        packed(counts)
    halves = np.zeros(101, int)
    halves[[60, 40, 100]] = 500, 500, 7
    assert packed(halves) == 507
    counts = rng.integers(0, 60, 129)
    counts[0] = 0
    assert packed(counts) <= 1.02 * (counts * np.arange(129)).sum() / 128 + 1


def test_pieces_of_documents(spark, tmp_path):
    # odd texts made up for the test, one of them in a third of the rows
    texts = [None, "", "a b", "word " * 3000, "é\n\n x"] + [f"text {n} " * (n % 90) for n in range(120)] + ["copy, " * 50] * 60
    rows = [(i % 150, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(5)
    library = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    out = pack(docs, library.to_str(), 2, 256).collect()
    found = sorted((r.doc_id is None, r.doc_id, tuple(library.encode(t or "").ids + [2])) for r, t in [(d, d.text) for d in docs.collect()])
    sequences = {}
    for r in out:
        assert len(r.ids) == 4 * r.length <= 1024 and r.ids_crc32 == zlib.crc32(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    # documents are whole: pieces of rows that share an id are told apart by their ids
    assert sum(len(ids) for _, _, ids in found) == sum(r.length for r in out)
    once = {r.doc_id: [] for r in out if r.doc_id is not None and 35 <= r.doc_id < 150}
    for r in sorted(out, key=lambda r: r.piece):
        if r.doc_id in once:
            assert r.start == len(once[r.doc_id]) and (r.piece == 0 or r.length == 256)
            once[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert {i: tuple(ids) for i, ids in once.items()} == {i: ids for _, i, ids in found if i in once}
    docs.limit(0).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert sequence_report(spark, str(tmp_path)).collect() == []
