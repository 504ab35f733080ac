import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from contactflow.llm.packing import compress, expand, lengths, packed_report, read_range
from contactflow.llm.pieces import library_encoder

# Odd texts made up for the test.
TEXTS = [None, "", " ", "  a  b \n\n c\t", "x<|endoftext|> y  <|endoftext|>", "don't!!  stop\xa0 \x85now \x1c \x1d x", "ééé 漢字 🙂 " * 5]


def test_grammar_round_trip_and_ranges():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 9, 5000), np.zeros(999, int), np.tile([1, 2, 3, 1, 2], 400), np.array([5]), np.array([], int)):
        symbols, rules = compress(ids.astype("<u4"), 100)
        assert (expand(symbols, rules, 100) == ids).all()
        assert len(ids) < 900 or len(symbols) <= len(ids) / 2
        sizes = lengths(rules, 100)
        for start in range(0, len(ids), 97):
            assert (read_range(symbols, rules, sizes, 100, start, 50) == ids[start : start + 50]).all()


def test_files_hold_the_library_ids(spark, tmp_path):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choices(["tion", "ther,", "Éa", "12", "\n", "", "ab'll"], k=200)) for _ in range(60)]
    encoder = library_encoder(library.to_str())
    want, start = {}, 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert encoder.ids(pa.array([text], pa.string()))[0].tolist() == ids, text
        ids.append(2)
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string, shard string").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in packed_report(spark, str(tmp_path)).collect()} == want
