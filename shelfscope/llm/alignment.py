"""Aligns the tokens that two tokenizers give to the same texts.

Tokens of both lie over the same bytes. Every token points to the token that
overlaps it and reaches farthest to the right; doubling these pointers until
nothing changes leads each token to the last one of its group, the smallest
stretch of text that both tokenizers cut out whole.

A token pair is linked where both end at the same byte. One of the two is then
a suffix of the other, so the number of different pairs is bounded by the two
vocabularies, whatever the size of the corpus: their counts can be broadcast.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.llm.bpe import byte_characters, slices_of

#: Bytes of text aligned at once (a longer text is aligned alone).
SLICE = 1_000_000
#: Ids of the second vocabulary lie below this, so a pair fits one integer.
SECOND = 1 << 16

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links binary"


@dataclass(frozen=True)
class Vocabularies:
    """A byte-level vocabulary file of the ``tokenizers`` library and a ``sentencepiece`` model, as read."""
    byte_level: str
    pieces: bytes


def read_vocabularies(folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                      pieces: str = "piece_bpe_32k.model") -> Vocabularies:
    """Both files; ``folder`` defaults to the variable TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return Vocabularies(a.read(), b.read())


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the written form of each id."""

    def __init__(self, files: Vocabularies):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        file = json.loads(files.byte_level)
        special = {t["content"] for t in file["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in file["model"]["vocab"].items()
                 if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        ids = range(self.second.get_piece_size())
        if len(ids) > SECOND:
            raise ValueError(f"the second vocabulary has {len(ids)} pieces, more than {SECOND}")
        self.bytes_a = pa.array(tokens, pa.large_binary())
        self.bytes_b = pa.array([bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in zip(ids, map(self.second.id_to_piece, ids), strict=True)], pa.large_binary())
        self.size = max(len(tokens), len(ids))
        #: Each id followed by each separator: after a token, before the other side, before a group, at the end.
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.size)], pa.large_string())

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text in both vocabularies; None unless both spell out a space and the text."""
        if not text:
            return None
        a = self.first.encode_to_numpy(" " + text).astype(np.int64)
        b = np.array(self.second.encode(text), np.int64)
        want = b" " + text.encode()
        return (a, b) if _joined(self.bytes_a, a) == want and _joined(self.bytes_b, b) == want else None

    def align(self, texts: list[str]) -> pa.StructArray:
        """The columns ALIGNED for each text."""
        found = [self.tokens(t) for t in texts]
        none = np.zeros(0, np.int64)
        ids_a, ids_b = ([f[side] if f else none for f in found] for side in (0, 1))
        count_a, count_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
        a, b = np.concatenate([none, *ids_a]), np.concatenate([none, *ids_b])
        end_a, end_b = np.cumsum(_lengths(self.bytes_a)[a]), np.cumsum(_lengths(self.bytes_b)[b])

        last = last_tokens(end_a, end_b)
        ends_group = last[len(a):] == np.arange(len(b))
        closing = np.flatnonzero(ends_group)           # the token of b that ends each group
        partner = np.searchsorted(end_a, end_b[closing])  # the token of a that ends there too
        group = np.cumsum(ends_group)[last] - 1
        group_a, group_b = group[:len(a)], group[len(a):]

        # Tokens in written order: group by group, a's before b's.
        at_a = np.arange(len(a)) + np.append(0, closing + 1)[group_a]
        at_b = np.arange(len(b)) + (partner + 1)[group_b]
        order = np.empty(len(a) + len(b), np.int64)
        order[at_a], order[at_b] = a, b
        order[at_a[partner]] += self.size
        order[at_b[closing]] += 2 * self.size
        stops = np.cumsum(count_a + count_b)
        order[stops[count_a > 0] - 1] += self.size
        written = self.written.take(pa.array(order))
        marks = np.frombuffer(written.buffers()[1], np.int64)[:len(order) + 1]
        groups = pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(marks[np.append(0, stops)].copy()), written.buffers()[2])

        links = (a[partner] * SECOND + b[closing]).astype("<u4")
        link_ends = np.searchsorted(closing, np.append(0, np.cumsum(count_b)))
        packed = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(4 * link_ends), pa.py_buffer(links)])
        columns = [pa.array(count_a), pa.array(count_b), pa.array(np.diff(link_ends)), groups.cast(pa.string()),
                   packed.cast(pa.binary())]
        return pa.StructArray.from_arrays(columns, names=["n_a", "n_b", "n_groups", "groups", "links"])


def _lengths(tokens: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(tokens.buffers()[1], np.int64)[:len(tokens) + 1])


def _joined(tokens: pa.Array, ids: np.ndarray) -> bytes:
    data = tokens.take(pa.array(ids)).buffers()[2]
    return data.to_pybytes() if data else b""


def last_tokens(end_a: np.ndarray, end_b: np.ndarray) -> np.ndarray:
    """For each token of a, then each of b: the token of b that ends its group.

    ``end_a`` and ``end_b`` are the end bytes of the tokens, which cover the same bytes.
    """
    n = len(end_a)
    over_a = np.searchsorted(end_b, end_a)  # the token of b that holds the last byte of each token of a
    over_b = np.searchsorted(end_a, end_b)
    ends = end_a[over_b] == end_b           # nothing reaches farther: the token points to itself
    to = np.concatenate([n + over_a, np.where(ends, n + np.arange(len(end_b)), over_b)])
    moving = np.flatnonzero(to[to] != to)
    while len(moving):
        to[moving] = to[to[moving]]
        moving = moving[to[to[moving]] != to[moving]]
    return to - n


@lru_cache(maxsize=1)
def _aligner(files: Vocabularies) -> Aligner:
    """One aligner for all tasks that a Python worker runs."""
    return Aligner(files)


def align_texts(docs: DataFrame, vocabularies: Vocabularies, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by the alignment of its two tokenizations.

    The first vocabulary reads a space and the text, the second the text, to which
    it adds that space; special tokens inside texts are plain text. New columns:
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (ids as in
    ``a1,a2|b1;a3|b2,b3``) and ``links``, the packed pairs that ``count_links``
    and ``rate_links`` read. Texts that are NULL, empty or not spelled out alike by
    both have no tokens: zeros and empty values. Input columns with these names
    are replaced; repeated rows stay; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)
    new = StructType.fromDDL(ALIGNED)
    others = [f for f in docs.schema.fields if f.name not in (text, *new.names)]

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared.value)
        for batch in stream:
            for at, part in slices_of(batch.column(len(others)), SLICE):
                made = aligner.align([t or "" for t in part.to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(at, len(part)) for i in range(len(others))] + made.flatten(),
                    names=[f.name for f in others] + new.names)

    return docs.select(*[f"`{f.name}`" for f in others], f"`{text}`") \
        .mapInArrow(batches, StructType([*others, *new.fields]))


def count_links(aligned: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``n``, ``best``): how often each pair of ids is linked; whether no ``a`` is linked to ``b`` oftener."""

    def counting(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in stream:
            new, times = np.unique(_packed(batch.column(0))[0], return_counts=True)
            merged, which = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            total = np.zeros(len(merged), np.int64)
            np.add.at(total, which, np.concatenate([counts, times]))
            pairs, counts = merged, total
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "n"])

    found = aligned.select("links").mapInArrow(counting, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")) \
        .select(F.expr(f"int(pair div {SECOND})").alias("a"), F.expr(f"int(pair % {SECOND})").alias("b"), "n")
    most = found.groupBy("b").agg(F.max("n").alias("most"))
    return found.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a column, and where those of each row begin and end."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    links = np.frombuffer(data, "<u4", count=offsets[-1] // 4) if data and offsets[-1] else np.zeros(0, "<u4")
    return links[offsets[0] // 4:], (offsets - offsets[0]) // 4


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``links`` replaced by three sums over each text's links.

    ``n_links`` is their number, ``n_best`` how many are the commonest of their
    second id, and ``count_sum`` the sum of their counts in ``counts``.
    """
    table = counts.select((F.col("a").cast("long") * SECOND + F.col("b")).alias("pair"), "n", "best").toArrow() \
        .sort_by("pair")
    known = [table.column(c).to_numpy() for c in ("pair", "n", "best")]
    shared = aligned.sparkSession.sparkContext.broadcast((known[0].astype(np.uint32), known[1], known[2].astype(np.int64)))
    others = [f for f in aligned.schema.fields if f.name not in ("links", "n_links", "n_best", "count_sum")]

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in stream:
            links, ends = _packed(batch.column(len(others)))
            at = np.searchsorted(pairs, links)
            sums = [np.append(0, np.cumsum(values[at]))[ends] for values in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.diff(ends)), *[pa.array(np.diff(s)) for s in sums]],
                names=[f.name for f in others] + ["n_links", "n_best", "count_sum"])

    return aligned.select(*[f"`{f.name}`" for f in others], "links").mapInArrow(
        batches, StructType([*others, *StructType.fromDDL("n_links long, n_best long, count_sum long").fields]))
