import random

import pyarrow as pa
from tokenizers import Tokenizer

from contactflow.llm.bpe import Codec
from contactflow.llm.pieces import PieceEncoder, library_encoder, read_tokenizer, slices

# Odd parts of text made up for the test.
PARTS = ["a", "B", "I", "'s", "'ll", "'", "é", "à", "×", "ß", " ", "  ", "\n", "\t", "\r\n", "\xa0", " ", "　", "\x85", "1", "23"]
PARTS += [",", ".", "!!", "<|endoftext|>", "<|", "|>", "漢", "́", "😀", "Σ", "don't", "\x1c", "​", "ö ", "İ"]


def odd_texts(count):
    rng = random.Random(6)
    return ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(count)] + [None, ""]


def test_cut_texts_have_the_library_ids():
    texts = odd_texts(20_000)
    for name, encoder in (("byte_bpe_50k.json", library_encoder), ("word_bpe_49k.json", lambda d: Codec(d).pieces)):
        definition = read_tokenizer(name)
        ids, at = encoder(definition).ids(pa.array(texts))
        want = Tokenizer.from_str(definition).encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
        for text, start, end, whole in zip(texts, at[:-1], at[1:], want):
            assert ids[start:end].tolist() == whole.ids, (name, text)


def test_frequent_pieces_outlive_a_full_table():
    asked = []
    encoder = PieceEncoder(lambda pieces: asked.extend(pieces) or [(len(p),) for p in pieces], remembered=40)
    for n in range(0, 300, 10):
        words = ["often"] + [f"{'x' * (n + i + 1)}" for i in range(10)]
        ids, at = encoder.ids(pa.array([",".join(words)]))
        assert ids.tolist()[::2] == list(map(len, words))
        assert len(encoder.newer) + len(encoder.older) <= 40
    assert asked.count(b"often") == 1


def test_slices_hold_all_rows():
    texts = ["a" * n for n in (0, 5, 30, 1, 1, 1, 9, 9)] + [None]
    batch = pa.record_batch([pa.array(texts)], names=["text"])
    cut = list(slices(iter([batch, batch.slice(0, 0)]), 0, limit=10))
    assert [t for b in cut for t in b.column(0).to_pylist()] == texts
    assert all(b.num_rows == 1 or sum(len(t or "") for t in b.column(0).to_pylist()) <= 10 for b in cut)
