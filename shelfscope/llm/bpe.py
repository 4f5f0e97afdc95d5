"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

The words of a partition that have not been met before are encoded together.
An index maps each mergeable pair to all its positions in those words; active
ranks are applied in ascending order, each to all its positions at once, and
the lists of the pairs next to a merge are updated. A text is then the
concatenation of its words' ids.

Reads vocabulary files of the ``tokenizers`` library whose normalizer is NFC,
white space to spaces and lower case, and whose model marks word ends.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

#: When a worker remembers more words than this, it keeps only those it meets again.
TABLE_WORDS = 150_000
#: Ids or characters returned at once.
CHUNK = 1_000_000

_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_NOT_SPACE = re.compile("[\x1c-\x1f]")  # str.split() takes these for white space


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Merges and tokens of one vocabulary file, given as its text."""

    def __init__(self, source: str):
        file = json.loads(source)
        model, end = file["model"], file["model"]["end_of_word_suffix"]
        kinds = [n["type"] for n in file["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not end or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("this vocabulary needs another normalizer or model")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        letters = byte_characters()
        #: the id of each byte inside a word, then of each as a word's last one
        self.letters = np.array([ids[c] for c in letters] + [ids[c + end] for c in letters])
        #: pair of ids -> (rank, merged id)
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.by_rank = list(self.merges)
        #: the rank of each pair of letters, -1 if they never merge
        self.letter_ranks = np.array([[self.merges.get((a, b), (-1,))[0] for b in self.letters.tolist()]
                                      for a in self.letters[:256].tolist()])
        self.split = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None


def _index_letters(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
    """Symbols of all words, each word followed by -1; where words begin; positions of each mergeable pair by rank."""
    length = np.array([len(w) for w in words])
    begin = np.concatenate(([0], np.cumsum(length + 1)))
    letter = np.zeros(begin[-1], np.int64)
    inside = np.ones(begin[-1], bool)
    inside[begin[1:] - 1] = False
    letter[inside] = np.frombuffer(b"".join(words), np.uint8)
    letter[begin[1:] - 2] += 256
    symbol = vocabulary.letters[letter]
    symbol[~inside] = -1  # pairs don't cross words
    rank = np.full(len(letter), -1)
    first = np.flatnonzero(inside[:-1] & inside[1:])
    rank[first] = vocabulary.letter_ranks[letter[first], letter[first + 1]]
    found = np.flatnonzero(rank >= 0)
    found = found[np.argsort(rank[found], kind="stable")]
    ranks, cuts = np.unique(rank[found], return_index=True)
    return symbol, begin, {r: p.tolist() for r, p in zip(ranks.tolist(), np.split(found, cuts[1:]), strict=False)}


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of each word as little-endian unsigned 32-bit integers, by merging pairs over all words together."""
    if not words:
        return []
    merges, by_rank = vocabulary.merges, vocabulary.by_rank
    symbols, begin, places = _index_letters(words, vocabulary)
    symbol = symbols.tolist()
    after = list(range(1, len(symbol) + 1))
    before = list(range(-1, len(symbol) - 1))
    active = list(places)
    heapq.heapify(active)
    while active:
        rank = heapq.heappop(active)
        positions = sorted(places.pop(rank, ()))
        pair = by_rank[rank]
        merged = merges[pair][1]
        for k, i in enumerate(positions):
            j = after[i]
            if symbol[i] != pair[0] or symbol[j] != pair[1]:
                continue  # an earlier merge took one of the two
            symbol[i], symbol[j] = merged, -2
            after[i] = after[j]
            before[after[j]] = i
            sooner = False
            for left in (before[i], i):
                if left >= 0 and (found := merges.get((symbol[left], symbol[after[left]]))):
                    if found[0] not in places:
                        places[found[0]] = []
                        heapq.heappush(active, found[0])
                    places[found[0]].append(left)
                    sooner |= found[0] < rank
            if sooner and k + 1 < len(positions):  # a better pair arose: it goes first
                places.setdefault(rank, []).extend(positions[k + 1:])
                heapq.heappush(active, rank)
                break
    symbols = np.array(symbol)
    kept = symbols >= 0
    packed = symbols[kept].astype("<u4").tobytes()
    ends = (4 * np.concatenate(([0], np.cumsum(kept)))[begin]).tolist()
    return [packed[a:b] for a, b in zip(ends, ends[1:], strict=False)]


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.table: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pieces(self, word: str) -> list[bytes | int]:
        """Parts of a run without white space: words to encode, or ids of special tokens."""
        if word.isascii() and word.isalpha():
            return [word.lower().encode()]
        out: list[bytes | int] = []
        marks = self.vocabulary.marks
        for part in marks.split(word) if marks else [word]:
            if part in self.vocabulary.special:
                out.append(self.vocabulary.special[part])
            else:  # a letter's lower case doesn't depend on its place in the word
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += [p.encode() for p in self.vocabulary.split.findall(plain)]
        return out

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [_SPACE.split(t) if _NOT_SPACE.search(t) else t.split() for t in texts]
        if len(self.table) > TABLE_WORDS:
            self.table, self.older = {}, self.table
        missing = set().union(*split) - self.table.keys()
        self.table.update((w, self.older[w]) for w in missing & self.older.keys())
        new = {w: self._pieces(w) for w in missing - self.older.keys()}
        words = list({p for pieces in new.values() for p in pieces if isinstance(p, bytes)})
        ids = dict(zip(words, encode_words(words, self.vocabulary), strict=True))
        ids |= {i: i.to_bytes(4, "little") for i in self.vocabulary.special.values()}
        for word, pieces in new.items():
            self.table[word] = ids[pieces[0]] if len(pieces) == 1 else b"".join(map(ids.__getitem__, pieces))
        return [b"".join(map(self.table.__getitem__, s)) for s in split]


def decode(ids: bytes, tokens: dict[int, str]) -> str:
    """Tokens joined by spaces, as the library decodes files that name no decoder."""
    return " ".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def slices_of(column: pa.Array, limit: int) -> Iterator[tuple[int, pa.Array]]:
    """Runs of values whose bytes sum up to about ``limit``."""
    size = np.cumsum(np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64))
    at = 0
    while at < len(column):
        done = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, done + limit, "right")))
        yield at, column.slice(at, to - at)
        at = to


def _map(docs: DataFrame, column: str, result: str, kind, make) -> DataFrame:
    """``docs`` with ``column`` replaced by ``result``; ``make()`` gives a function of a list of values."""
    others = [f for f in docs.schema.fields if f.name not in (column, result)]

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in stream:
            values = batch.column(len(others))
            for at, part in slices_of(values, CHUNK):
                made = pa.array(convert(part.to_pylist()), pa.binary() if kind == BinaryType() else pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(at, len(part)) for i in range(len(others))] + [made],
                    names=[f.name for f in others] + [result])

    return docs.select(*[f"`{f.name}`" for f in others], f"`{column}`") \
        .mapInArrow(batches, StructType([*others, StructField(result, kind)]))


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a vocabulary file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``text`` replaced by its token ids, packed as little-endian 32-bit integers.

    ``vocabulary`` is the text of a vocabulary file. NULL and empty texts have no
    tokens. An input column named as ``ids`` is replaced; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return _map(docs, text, ids, BinaryType(), lambda: _encoding(shared.value))


@lru_cache(maxsize=1)
def _encoder(source: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(Vocabulary(source))


def _encoding(source: str):
    encoder = _encoder(source)
    return lambda texts: encoder.encode(t or "" for t in texts)


def decode_texts(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``docs`` with packed ``ids`` replaced by the text they decode to; NULL decodes to an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        tokens = Vocabulary(shared.value).tokens
        return lambda values: [decode(v or b"", tokens) for v in values]

    return _map(docs, ids, text, StringType(), make)
