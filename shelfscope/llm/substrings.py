"""Removal of word passages that occur more than once in a corpus.

A window is ``size`` consecutive words of one document. Its Rabin-Karp hash is
counted over all documents; every word covered by a window that also starts
anywhere else is removed, and overlapping windows merge into maximal intervals.

Windows are counted in packed form (see ``exchange``): the corpus is shuffled
once as text and once as hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm import arrays, exchange

_SECOND = np.uint64(0xA0761D6478BD642F)


def _windows(text: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Hash pairs of all windows of a group, and per slice of texts what is needed to apply them."""
    data, offsets = arrays.text_bytes(text)
    hashes, places, slices = [], [], []
    for a, b in arrays.slices(offsets):
        own, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        start, end, first = arrays.find_words(own, at)
        starts = np.flatnonzero(arrays.window_starts(first, size))
        words = arrays.word_hashes(own, start, end)
        hashes.append(arrays.window_hashes(words, size)[starts])
        places.append(arrays.window_hashes(arrays.mix(words ^ _SECOND), size)[starts])
        slices.append((own, at, start, first, starts))
    if not slices:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), []
    return np.concatenate(hashes), np.concatenate(places), slices


def _cut(own: np.ndarray, at: np.ndarray, start: np.ndarray, first: np.ndarray,
         gone: np.ndarray) -> list[tuple[bytes, int, int, list[dict]]]:
    """Each text of a slice without its removed words: (kept, words, removed words, intervals)."""
    out = []
    total = np.concatenate(([0], np.cumsum(gone)))
    for i in range(len(at) - 1):
        lo, hi = first[i], first[i + 1]
        text = own[at[i]:at[i + 1]]
        removed = int(total[hi] - total[lo])
        spans = []
        if removed:
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone[lo:hi].view(np.int8), [0]))))
            byte = np.append(start[lo:hi], at[i + 1]) - at[i]
            pieces, done = [], 0
            for a, b in edges.reshape(-1, 2).tolist():
                spans.append({"start": a, "end": b})
                pieces.append(text[done:byte[a]])
                done = byte[b]
            text = np.concatenate([*pieces, text[done:]])
        out.append((text.tobytes(), int(hi - lo), removed, spans))
    return out


def remove_repeated_passages(docs: DataFrame, text: str = "text", size: int = 35) -> DataFrame:
    """``docs`` with every passage that occurs more than once cut out of ``text``.

    Returns all columns of ``docs`` (``text`` holds what is kept, with its
    white space) and ``n_words``, ``n_removed`` and ``removed_spans``, the
    maximal removed intervals as word positions; input columns of these three
    names are replaced. Windows are judged on the input, not on what is left.
    A NULL text has no words and stays NULL; repeated rows count as separate
    documents, so both lose what they share; an empty table gives an empty one.
    """
    buckets = exchange.parts(docs, text)
    dealt = exchange.deal(docs, text, buckets)

    def sending(key: tuple, table: pa.Table) -> pa.Table:
        hashes, places, _ = _windows(table.column("text"), size)
        distinct, begin, _ = exchange.arrange(hashes, places, buckets)
        return exchange.send(key[0].as_py(), distinct, begin)

    def removing(table: pa.Table, answer: pa.Table) -> pa.Table:
        hashes, places, slices = _windows(table.column("text"), size)
        _, begin, which = exchange.arrange(hashes, places, buckets)
        repeated = (exchange.read_answers(answer, begin) > 0) | (np.bincount(which, minlength=begin[-1]) > 1)
        rows, done = [], 0
        for own, at, start, first, starts in slices:
            hit = starts[repeated[which[done:done + len(starts)]]]
            done += len(starts)
            rows += _cut(own, at, start, first, arrays.covered(hit, size, len(start)))
        kept, words, removed, spans = zip(*rows, strict=True) if rows else ((), (), (), ())
        was_null = np.asarray(table.column("text").is_null())
        return pa.table({
            "text": pa.array(kept, pa.binary(), mask=was_null).cast(pa.string()),
            "rest": table.column("rest"), "n_words": pa.array(words, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "removed_spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})

    answer = exchange.answers(dealt.groupBy("grp").applyInArrow(sending, exchange.SENT))
    done = dealt.groupBy("grp").cogroup(answer.groupBy("grp")).applyInArrow(
        removing, exchange.schema(
            dealt, "n_words long, n_removed long, removed_spans array<struct<start:int,end:int>>"))
    return exchange.undeal(done, docs, text, n_words=F.col("n_words"), n_removed=F.col("n_removed"),
                           removed_spans=F.col("removed_spans"))
