"""Token ids of many texts at once, encoding each distinct piece of text only once.

Texts are cut where no token can cross, in one pass over their bytes. Arrow
numbers the distinct pieces, only new ones are encoded, and the ids of all texts
are put together from those of their pieces.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED = 400_000  # pieces that a worker keeps at most
SLICE_BYTES = 2 << 20  # text that is cut at once; a longer text makes its own slice

HIGH, LETTER, DIGIT, BLANK, SPACE, OTHER = range(6)
KIND = np.full(256, HIGH, np.uint8)
KIND[:128] = OTHER
KIND[ord("A") : ord("Z") + 1] = KIND[ord("a") : ord("z") + 1] = LETTER
KIND[ord("0") : ord("9") + 1] = DIGIT
KIND[9:14], KIND[32] = BLANK, SPACE


def cuts(data: np.ndarray) -> np.ndarray:
    """Which bytes start a new piece.

    A piece ends where letters, digits or signs end, as the tokenizers' patterns
    all split there. White space stays with the word behind it, but for a single
    line break or tab. There is no cut behind an apostrophe ('s, 'll) or beside
    characters other than ASCII and the letters of Latin-1.
    """
    out = np.zeros(len(data), bool)
    if not len(data):
        return out
    kind = KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = LETTER
    before, after = kind[:-1], kind[1:]
    change = np.flatnonzero((before != after) & (before != HIGH) & (after != HIGH)) + 1
    a, b = kind[change - 1], kind[change]
    blank = (a == BLANK) | (a == SPACE)
    alone = (a == BLANK) & (b != SPACE) & (change > 1)
    alone[alone] = np.isin(kind[change[alone] - 2], (LETTER, DIGIT, OTHER))
    quoted = (data[change - 1] == ord("'")) & (b == LETTER)
    out[change[(~blank | alone) & ~quoted]] = True
    out[0] = True
    return out


class PieceEncoder:
    """Ids of whole texts; ``encode`` gives the ids of each of a list of pieces.

    ``special`` are strings with an id of their own, which are never cut.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[Sequence[int]]], special: Sequence[str] = (), remembered: int = REMEMBERED):
        self.encode, self.special, self.half = encode, [s.encode() for s in special], remembered // 2
        # pieces move to the newer table when they occur again, so frequent ones outlive a full table
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, four bytes each."""
        out = list(map(self.newer.get, pieces))
        missing = [i for i, ids in enumerate(out) if ids is None]
        new = []
        for i in missing:
            out[i] = ids = self.older.get(pieces[i])
            if ids is None:
                new.append(i)
        for i, ids in zip(new, self.encode([pieces[i] for i in new]) if new else ()):
            out[i] = array("I", ids).tobytes()
        if len(self.newer) + len(missing) > self.half:
            self.older, self.newer = self.newer, {}
        if len(missing) <= self.half:
            self.newer.update((pieces[i], out[i]) for i in missing)
        return out

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts among them (one entry more than texts); null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8)[at[0] : at[-1]] if held and at[-1] > at[0] else np.zeros(0, np.uint8)
        at = at - at[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts = cuts(data)
        for token in self.special:
            raw = data.tobytes() if token[0] in data else b""
            found = raw.find(token)
            while found >= 0:
                starts[found + 1 : found + len(token)] = False
                found = raw.find(token, found + len(token))
        starts[at[:-1][at[:-1] < at[1:]]] = True
        first = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(np.append(first, len(data))), pa.py_buffer(np.ascontiguousarray(data))]
        coded = pa.Array.from_buffers(pa.large_binary(), len(first), buffers).dictionary_encode()
        known = self._look_up(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int32, len(known)) >> 2
        flat = np.frombuffer(b"".join(known), np.uint32)
        piece = coded.indices.to_numpy()
        count = sizes[piece]
        ends = np.append(0, np.cumsum(count, dtype=np.int64))
        begin = np.cumsum(sizes, dtype=np.int32) - sizes
        source = np.repeat(begin[piece] - ends[:-1].astype(np.int32), count)
        source += np.arange(len(source), dtype=np.int32)
        return flat[source], ends[np.searchsorted(first, at)]


def slices(batches: Iterator[pa.RecordBatch], column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()  # workers stay alive beside the executor's own memory


PLAIN = re.compile(rb" ?[A-Za-z]+")
WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
# Byte-level vocabularies write each byte as a printable character: itself, or the next one from 256 on.
PRINTED = np.arange(256, dtype="<u4")
PRINTED[[*range(33), *range(127, 161), 173]] = range(256, 324)
PRINTED[ord("\n")] = ord("\n")  # parts words here


@lru_cache(2)
def library_encoder(definition: str) -> PieceEncoder:
    """Encodes as the tokenizers library does by the given file's text, without its truncation and padding.

    One for each worker process and file, so that its pieces stay known from one task to the next.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    model, split = library.model, library.pre_tokenizer
    # in a byte-level vocabulary a word with its blank is one piece for the model
    direct = not library.normalizer and split and [w for w, _ in split.pre_tokenize_str(" aé1")] == ["ĠaÃ©", "1"]

    def encode(pieces: list[bytes]) -> list[Sequence[int]]:
        words = [i for i, piece in enumerate(pieces) if WORD.fullmatch(piece)] if direct else []
        printed = PRINTED[np.frombuffer(b"\n".join([pieces[i] for i in words]), np.uint8)].tobytes().decode("utf-32-le")
        out: list[Sequence[int] | None] = [None] * len(pieces)
        for i, word in zip(words, printed.split("\n")):
            out[i] = [t.id for t in model.tokenize(word)]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, got in zip(rest, library.encode_batch_fast([pieces[i].decode() for i in rest], add_special_tokens=False)):
            out[i] = got.ids
        return out

    return PieceEncoder(encode, [t["content"] for t in json.loads(definition)["added_tokens"]])


def vocabulary_size(definition: str) -> int:
    return Tokenizer.from_str(definition).get_vocab_size()


def read_tokenizer(name: str, path: str | None = None) -> str:
    """The text of a tokenizer file, by default the one of that name in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
