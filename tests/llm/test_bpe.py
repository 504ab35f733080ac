import hashlib
import os
import random

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from contactflow.llm.bpe import Codec, encode_documents, round_trip_report
from contactflow.llm.pieces import read_tokenizer

# Odd texts made up for the test.
TEXTS = [
    None,
    "",
    " \n\t",
    "Hello, world! It's 1234 o'clock... isn't it?",
    "aaaaaaaaaaaaaaaa aaaaaaa hahahahahahaha oooooo !!!!!!! -----",
    "ÄÖÜ straße İstanbul ΣΑΣ é 漢字かな \x1c\x1d x\x85y\xa0z w",
    "a<|endoftext|>b <|startoftext|> <|endoftext|",
    "THEDHESH!! thanedble*** erinnd&&& 🙂🙂 ​",
]


def texts():
    rng = random.Random(2)
    syllables = ["th", "er", "an", "in", "ou", "tion", "a", "e", "s", "ll", "é", "ß", "sch", "X", "9", "'s", "-"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 9))) for _ in range(4000)]
    return TEXTS + [" ".join(words[i : i + 100]) for i in range(0, 4000, 100)]


def test_ids_and_text_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    codec, library = Codec(read_tokenizer("word_bpe_49k.json")), Tokenizer.from_file(path)
    for text in texts():
        want = library.encode(text or "", add_special_tokens=False).ids
        got = codec.encode(None if text is None else text.encode())
        assert got == want, text
        assert codec.decode(got) == library.decode(want, skip_special_tokens=False)


def test_small_vocabularies_with_overlapping_merges():
    rng = random.Random(4)
    for _ in range(60):
        vocab, merges = {"a": 0, "b": 1}, []
        while len(merges) < 12:
            u, v = rng.choice(list(vocab)), rng.choice(list(vocab))
            if u + v not in vocab:
                vocab[u + v] = len(vocab)
                merges.append((u, v))
        library = Tokenizer(models.BPE(vocab, merges))
        library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        library.decoder = decoders.Fuse()
        codec = Codec(library.to_str())
        for _ in range(60):
            word = "".join(rng.choices("ab", k=rng.randint(1, 14)))
            assert codec.encode(word.encode()) == library.encode(word).ids, (merges, word)
            assert codec.decode(codec.encode(word.encode())) == word


def test_table_round_trip(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = {r.doc_id: r for r in encode_documents(spark, docs, "").collect()}
    report = {r.doc_id: r for r in round_trip_report(spark, str(tmp_path)).collect()}
    assert len(encoded) == len(report) == len(rows)
    for i, r in report.items():
        assert r.n_tokens == encoded[i].n_tokens == len(encoded[i].ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, encoded[i].ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(encoded[i].decoded.encode()).hexdigest()
