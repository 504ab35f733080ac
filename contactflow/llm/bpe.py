"""Byte-pair encoding by a tokenization automaton.

The automaton reads tokens: its arcs are labelled with tokens, and a sequence
of tokens has a path exactly if it is the encoding of its text. It starts with
one state that loops on every base symbol. Each merge (u, v) -> w, in order,
applies the same gadget: the state behind u is copied without its arc v, arcs u
lead to the copy, and wherever u could be followed by v there is now an arc w
to the state behind v. Copies share what they inherit: a state keeps only the
arcs it lost, with the number of the merge that removed them.

A word is encoded by following the arcs whose labels spell it. Every prefix has
one encoding, so one state for each position is enough.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from contactflow.llm.pieces import PLAIN, PieceEncoder, read_tokenizer, slices
from contactflow.tables import load

MAX_TRANSITIONS = 500_000  # a worker's table of transitions is emptied when full
REMEMBERED = 250_000  # pieces that a worker keeps at most
NEVER = 1 << 60
WORDS = "word_bpe_49k.json"
SLICE_BYTES = 1 << 20  # text encoded and decoded at once


class Automaton:
    """The tokenization automaton of a vocabulary and its ordered merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.word_end = word_end
        self.labels = {i: t for t, i in vocab.items()}
        self.lost: dict[tuple[int, int], int] = {}  # (token behind which, arc): merge that removed it
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: merge that made it, its two parts
        for n, (u, v) in enumerate(merges):
            a, b, whole = vocab[u], vocab[v], vocab[u + v]
            self.lost.setdefault((a, b), n)
            self.parts.setdefault(whole, (n, a, b))
        self.spelling: dict = {}
        for token, i in vocab.items():
            node = self.spelling
            for symbol in self.symbols(token.removesuffix(word_end) if word_end else token, bool(word_end) and token.endswith(word_end)):
                node = node.setdefault(symbol, {})
            node[None] = i
        self.table: dict[int, bool] = {}  # by state * width + token
        self.width = max(self.labels, default=0) + 1

    def symbols(self, word: str, ended: bool = True) -> list[str]:
        out = list(word)
        if ended and out:
            out[-1] += self.word_end
        return out

    def _arc(self, state: int, token: int) -> bool:
        """Whether the state behind one token has an arc for another.

        A state inherits from the state of its token's right part, as that was
        when the token was made; an arc exists if its label's left part had one
        when the label was made.
        """
        until = NEVER
        while True:
            arc, made = token, NEVER
            while True:
                n = self.lost.get((state, arc))
                if n is not None and n < until and n <= made:
                    return False
                if arc not in self.parts:
                    break
                made, arc, _ = self.parts[arc]
            if state not in self.parts:
                return True
            until, _, state = self.parts[state]

    def encode(self, word: str) -> list[int]:
        """The tokens of one pre-split word."""
        symbols, table, width = self.symbols(word), self.table, self.width
        if len(table) > MAX_TRANSITIONS:
            table.clear()
        n = len(symbols)
        state: list[int | None] = [None] * (n + 1)
        origin = [0] * (n + 1)
        for i in range(n):
            at = state[i]
            if i and at is None:
                continue
            node = self.spelling
            for j in range(i, n):
                node = node.get(symbols[j])
                if node is None:
                    break
                token = node.get(None)
                if token is None:
                    continue
                if i:
                    arc = table.get(at * width + token)
                    if arc is None:
                        arc = table[at * width + token] = self._arc(at, token)
                    if not arc:
                        continue
                state[j + 1], origin[j + 1] = token, i
        out, j = [], n
        while j:
            out.append(state[j])
            j = origin[j]
        return out[::-1]


class Codec:
    """Encodes whole texts and decodes ids as the given tokenizer file defines.

    The file's own rules normalise and split the text; the automaton encodes
    the words; repeated pieces of text are looked up.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.labels = dict(self.automaton.labels)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: t for t, i in self.special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        rules = Tokenizer.from_str(definition)
        self.normalizer, self.splitter, self.decoder = rules.normalizer, rules.pre_tokenizer, rules.decoder
        # a vocabulary that lower-cases and splits words as usual needs its rules only for unusual pieces
        self.direct = [self._by_rules(w) for w in (b"Ab", b" aB")] == [self.automaton.encode("ab")] * 2
        self.pieces = PieceEncoder(lambda pieces: list(map(self._piece, pieces)), list(self.special), REMEMBERED)

    def _piece(self, piece: bytes) -> list[int]:
        if self.direct and PLAIN.fullmatch(piece):
            return self.automaton.encode(piece.decode().strip().lower())
        return self._by_rules(piece)

    def _by_rules(self, piece: bytes) -> list[int]:
        out: list[int] = []
        text = piece.decode()
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                for word, _ in self.splitter.pre_tokenize_str(part):
                    out += self.automaton.encode(word)
        return out

    def encode(self, text: bytes | None) -> list[int]:
        return self.pieces.ids(pa.array([text], pa.binary()))[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The arc labels of the ids, joined as the file's decoder says (by blanks if it has none)."""
        labels = list(map(self.labels.__getitem__, ids))
        return self.decoder.decode(labels) if self.decoder else " ".join(labels)


@lru_cache(2)
def _codec(definition: str) -> Codec:
    """One codec for each worker process and tokenizer file."""
    return Codec(definition)


def round_trip_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """For every document: its number of tokens, and digests of its ids and of the text decoded from them."""
    shared = spark.sparkContext.broadcast(read_tokenizer(WORDS, tokenizer))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        names = {i: str(i) for i in codec.labels}
        for batch in slices(batches, 1, SLICE_BYTES):
            flat, at = codec.pieces.ids(batch.column(1))
            ids_digests, text_digests = [], []
            for start, end in zip(at[:-1], at[1:]):
                ids = flat[start:end].tolist()
                ids_digests.append(sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(sha256(codec.decode(ids).encode()).hexdigest())
            columns = [batch.column(0), pa.array(np.diff(at)), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = load(spark, folder, "documents").select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(each, T.StructType([rows.schema["doc_id"]]).add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` of every document; a null text is empty."""
    shared = spark.sparkContext.broadcast(read_tokenizer(WORDS, tokenizer))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in slices(batches, 1, SLICE_BYTES):
            flat, at = codec.pieces.ids(batch.column(1))
            ids = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat.astype(np.int32)))
            decoded = pa.array([codec.decode(flat[start:end].tolist()) for start, end in zip(at[:-1], at[1:])], pa.string())
            yield pa.record_batch([batch.column(0), pa.array(np.diff(at)), ids, decoded], names=["doc_id", "n_tokens", "ids", "decoded"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(each, T.StructType([rows.schema["doc_id"]]).add("n_tokens", "long").add("ids", T.ArrayType(T.IntegerType())).add("decoded", "string"))
