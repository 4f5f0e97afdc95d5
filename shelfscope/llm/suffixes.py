"""Removal of byte strings that occur earlier in a corpus, by column-wise suffix sorting.

Sorting all suffixes of a corpus in one place is impossible, so they are first
dealt into collections that can be sorted apart. Every window of ``size`` bytes has
an anchor, its lowest-hashing substring of ANCHOR bytes. Equal windows have equal
anchors at the same distance, so only windows with the same anchor need comparing,
and anchors that occur once need nothing. The stretch of text around an anchor
that holds all its windows is a short document of such a collection.

An anchor may lie in very many different stretches, as a line of boilerplate does. Its
stretches would be one huge collection, so beyond CROWD of them its windows are
compared one by one instead: dealt by a hash of the whole window, each once per
group, so equal windows still meet and no anchor is a task of its own.

A collection is built column by column, from the last to the first: each round puts
one symbol before the suffix of every document and updates their sorted order and
the lengths of common prefixes between neighbours, as in the column-wise
construction of a collection's Burrows-Wheeler transform. As the documents are
aligned at their anchors, equal windows begin in the same column, so a round needs
only the suffixes of the one before. Neighbours that share ``size`` bytes hold the
same window, and all but the earliest are marked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm import arrays, exchange

ANCHOR = 24
#: Most different stretches around one anchor that are sorted together.
CROWD = 10_000
#: Bytes of text whose hashes are computed at once; they take about a hundred times the memory.
_SLICE = 1 << 18
_PLACE = np.uint64(0x1D8E4E27C47D124F)
_OTHER_VALUES = arrays.mix(arrays.BYTE_VALUES ^ _PLACE)
_NO_ID = np.iinfo(np.int64).max
#: Where a piece of text belongs in reading order: its document, and its position in its group.
_PLACED = [("id", "<i8"), ("tie", "<i8"), ("at", "<i8")]
#: One stretch of text, and its windows.
_HEAD = np.dtype([*_PLACED, ("before", "<u2"), ("windows", "<u2")])
#: One window of a crowded anchor.
_WINDOW = np.dtype([*_PLACED, ("hash", "<u8")])
#: What a bucket holds: its number is ``kind * buckets`` and more.
_STRETCHES, _WINDOWS, _FOUND = range(3)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every run of ``width`` keys."""
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:]) if width > span else keys


class _Group:
    """The texts of one group in reading order, and the stretches around their anchors."""

    def __init__(self, table: pa.Table, size: int):
        self.ids = np.asarray(table.column("id").fill_null(_NO_ID))
        self.ties = np.asarray(table.column("tie"))
        order = np.lexsort((self.ties, self.ids))
        self.table, self.ids, self.ties = table.take(pa.array(order)), self.ids[order], self.ties[order]
        self.data, self.offsets = arrays.text_bytes(self.table.column("text"))
        parts = [self._stretches(a, b, size) for a, b in arrays.slices(self.offsets, _SLICE)]
        #: for each stretch: first window, number of windows, anchor position, hash of anchor, hash of all
        self.first, self.windows, self.at, self.anchor, self.whole = (
            np.concatenate(x) if parts else np.zeros(0, np.int64) for x in (zip(*parts, strict=True) if parts else [()] * 5))
        order = np.lexsort((self.first, self.whole))
        same = np.zeros(len(order), dtype=bool)
        same[1:] = self.whole[order][1:] == self.whole[order][:-1]
        self.seen = np.zeros(len(order), dtype=bool)  # an equal stretch comes earlier in this group
        self.seen[order] = same

    def _stretches(self, a: int, b: int, size: int) -> tuple[np.ndarray, ...]:
        base = int(self.offsets[a])
        own, at = self.data[base:self.offsets[b]], self.offsets[a:b + 1] - base
        starts = arrays.window_starts(at, size)
        if not starts.any():
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
        power, inverse = arrays.power_tables(len(own))
        prefix = np.zeros(len(own) + 1, dtype=np.uint64)
        np.cumsum(arrays.BYTE_VALUES[own] * power[:-1], out=prefix[1:])
        pieces = arrays.mix((prefix[ANCHOR:] - prefix[:-ANCHOR]) * inverse[:len(own) - ANCHOR + 1])
        keys = pieces & np.uint64(0xFFFFFFFF00000000) | np.arange(len(pieces), dtype=np.uint64)
        anchors = (_lowest(keys, size - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        windows = np.flatnonzero(starts)
        anchors = anchors[windows]
        new = np.ones(len(windows), dtype=bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1)
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(windows)))
        first, anchors = windows[begin], anchors[begin]
        whole = arrays.mix((prefix[first + count - 1 + size] - prefix[first]) * inverse[first]) \
            ^ (anchors - first).astype(np.uint64)
        return first + base, count, anchors + base, pieces[anchors], whole

    def windows_of(self, stretches: np.ndarray) -> np.ndarray:
        """Positions of all windows of some stretches, in reading order."""
        count = self.windows[stretches]
        return np.repeat(self.first[stretches] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))

    def hashes(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the windows at ascending positions."""
        out = np.zeros((2, len(at)), dtype=np.uint64)
        for a, b in arrays.slices(self.offsets, _SLICE):
            base, (i, j) = self.offsets[a], np.searchsorted(at, self.offsets[[a, b]])
            if i < j:
                own, start = self.data[base:self.offsets[b]], at[i:j] - base
                power, inverse = arrays.power_tables(len(own))
                for k, values in enumerate((arrays.BYTE_VALUES, _OTHER_VALUES)):
                    prefix = np.zeros(len(own) + 1, dtype=np.uint64)
                    np.cumsum(values[own] * power[:-1], out=prefix[1:])
                    out[k, i:j] = arrays.mix((prefix[start + size] - prefix[start]) * inverse[start])
        return out[0], out[1]

    def place(self, at: np.ndarray, kind: np.dtype) -> np.ndarray:
        """Records of ``kind`` for the pieces of text at these positions."""
        doc = np.searchsorted(self.offsets, at, "right") - 1
        out = np.zeros(len(at), kind)
        out["id"], out["tie"], out["at"] = self.ids[doc], self.ties[doc], at
        return out


def _ask(group: _Group, grp: int, buckets: int) -> pa.Table:
    """The distinct anchors by bucket, and 8 * log2 of the number of different stretches around each."""
    distinct, begin, which = exchange.arrange(group.anchor, arrays.mix(group.anchor ^ _PLACE), buckets)
    count = np.bincount(which[~group.seen], minlength=len(distinct))
    level = np.minimum(np.ceil(8 * np.log2(np.maximum(count, 1))), 255).astype(np.uint8)
    sent = exchange.send(grp, distinct, begin)
    return sent.append_column("stretches", pa.array(
        [level[begin[i]:begin[i + 1]].tobytes() for i in sent.column("bucket").to_pylist()], pa.binary()))


def _judge(table: pa.Table, crowd: int) -> pa.Table:
    """For each anchor sent: 0 if one stretch holds it, 1 if several do, 2 if more than ``crowd``."""
    blobs = table.column("stretches").to_pylist()
    hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
    order = np.argsort(hashes)
    h = hashes[order]
    begin = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
    count = np.exp2(np.arange(256) / 8)[np.frombuffer(b"".join(blobs), np.uint8)[order]]
    total = np.add.reduceat(count, begin)
    level = np.empty(len(h), dtype=np.uint8)
    level[order] = np.repeat((total > 1).astype(np.uint8) + (total > crowd), np.diff(np.append(begin, len(h))))
    ends = np.cumsum([len(b) for b in blobs])
    return pa.table({
        "grp": table.column("grp"), "bucket": table.column("bucket"),
        "spread": pa.array([level[e - len(b):e].tobytes() for b, e in zip(blobs, ends, strict=True)], pa.binary())})


def _levels(group: _Group, answer: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``_judge`` says about the anchor of each stretch, and the anchor's bucket."""
    _, begin, which = exchange.arrange(group.anchor, arrays.mix(group.anchor ^ _PLACE), buckets)
    return exchange.read_answers(answer, begin)[which], np.searchsorted(begin, which, "right") - 1


def _ask_windows(table: pa.Table, answer: pa.Table, grp: int, buckets: int, size: int) -> pa.Table:
    """The distinct windows of crowded anchors by bucket."""
    if not any(b"\2" in blob for blob in answer.column("spread").to_pylist()):
        return exchange.send(grp, np.zeros(0, np.uint64), np.zeros(buckets + 1, np.int64))
    group = _Group(table, size)
    crowded = np.flatnonzero((_levels(group, answer, buckets)[0] == 2) & ~group.seen)
    distinct, begin, _ = exchange.arrange(*group.hashes(group.windows_of(crowded), size), buckets)
    return exchange.send(grp, distinct, begin)


def _packed(grp: int, buckets: np.ndarray, heads: list[bytes], texts: list[bytes]) -> pa.Table:
    return pa.table({
        "bucket": pa.array(buckets, pa.int32()), "grp": pa.array(np.full(len(heads), grp), pa.int32()),
        "heads": pa.array(heads, pa.binary()), "texts": pa.array(texts, pa.binary())})


def _send_windows(group: _Group, crowded: np.ndarray, answer: pa.Table, grp: int, buckets: int, size: int) -> pa.Table:
    """The first of each window that other groups hold too, packed by bucket, and where this group repeats one."""
    at = group.windows_of(crowded)
    distinct, begin, which = exchange.arrange(*group.hashes(at, size), buckets)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, which, at)
    sent = np.flatnonzero(exchange.read_answers(answer, begin) > 0)
    head = group.place(first[sent], _WINDOW)
    head["hash"] = distinct[sent]
    cuts = np.searchsorted(sent, begin)
    full = np.flatnonzero(np.diff(cuts))
    heads = [head[cuts[i]:cuts[i + 1]].tobytes() for i in full] + [at[at != first[which]].astype("<i8").tobytes()]
    return _packed(grp, np.append(_WINDOWS * buckets + full, _FOUND * buckets + grp), heads, [b""] * len(heads))


def _send(group: _Group, answer: pa.Table, grp: int, buckets: int, size: int) -> pa.Table:
    """The distinct stretches whose anchor occurs more than once, packed by bucket; of crowded anchors, the windows."""
    kind = np.asarray(answer.column("bucket")) // buckets
    level, bucket = _levels(group, answer.filter(pa.array(kind == _STRETCHES)), buckets)
    sent = np.flatnonzero((level == 1) & ~group.seen)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    bucket = bucket[sent]
    head = group.place(group.first[sent], _HEAD)
    head["before"], head["windows"] = group.at[sent] - group.first[sent], group.windows[sent]
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    length = group.windows[sent] + size - 1
    texts = []
    for i in full:
        own = slice(cuts[i], cuts[i + 1])
        ends = np.cumsum(length[own])
        index = np.arange(int(ends[-1])) + np.repeat(group.first[sent[own]] - ends + length[own], length[own])
        texts.append(group.data[index].tobytes())
    out = _packed(grp, full, [head[cuts[i]:cuts[i + 1]].tobytes() for i in full], texts)
    crowded = np.flatnonzero((level == 2) & ~group.seen)
    if not len(crowded):
        return out
    windows = answer.filter(pa.array(kind == _WINDOWS))
    windows = windows.set_column(windows.column_names.index("bucket"), "bucket", pa.array(
        np.asarray(windows.column("bucket")) - _WINDOWS * buckets, pa.int32()))
    return pa.concat_tables([out, _send_windows(group, crowded, windows, grp, buckets, size)])


def repeated_windows(symbols: np.ndarray, owned: np.ndarray, rank: np.ndarray, size: int) -> np.ndarray:
    """Marks windows that an aligned document of lower rank also holds.

    ``symbols`` has a row per column and an entry per document, -1 where it has
    none; ``owned`` is true where a document has a window beginning in that column.
    """
    n = symbols.shape[1]
    order, common = np.arange(n), np.zeros(n + 1, dtype=np.int32)
    marked = np.zeros(owned.shape, dtype=bool)
    for column in range(len(symbols) - 1, -1, -1):
        symbol = symbols[column][order]
        move = np.argsort(symbol, kind="stable")
        symbol, order = symbol[move], order[move]
        ends = np.empty(2 * (n - 1), dtype=np.int64)
        ends[0::2], ends[1::2] = move[:-1] + 1, move[1:] + 1
        least = np.minimum.reduceat(common, ends)[0::2] if n > 1 else common[:0]
        common = np.zeros(n + 1, dtype=np.int32)
        common[1:n] = np.where((symbol[1:] == symbol[:-1]) & (symbol[1:] >= 0), least + 1, 0)
        if column < len(owned) and owned[column].any():
            new = np.flatnonzero(common[:n] < size)
            earliest = np.repeat(np.minimum.reduceat(rank[order], new), np.diff(np.append(new, n)))
            marked[column, order] = rank[order] > earliest
    return marked & owned


def _reading_order(table: pa.Table, head: np.ndarray, *first: np.ndarray) -> np.ndarray:
    """The order of the pieces of all rows, by the keys ``first`` before anything else."""
    grp = np.repeat(np.asarray(table.column("grp")), np.asarray(pc.binary_length(table.column("heads"))) // head.itemsize)
    return np.lexsort((head["at"], grp, head["tie"], head["id"], *first))


def _mark(table: pa.Table, size: int) -> pa.Table:
    """Positions of the windows, of all stretches sent to a bucket, that occur earlier."""
    blobs = table.column("heads").to_pylist()
    head = np.frombuffer(b"".join(blobs), _HEAD)
    data = np.frombuffer(b"".join(table.column("texts").to_pylist()), np.uint8)
    columns, n = size - ANCHOR + 1, len(head)
    length = head["windows"].astype(np.int64) + size - 1
    first = columns - 1 - head["before"].astype(np.int64)
    symbols = np.full((columns + size - 1, n), -1, dtype=np.int16)
    edge = np.concatenate(([0], np.cumsum(length)))
    for a in range(0, n, 10_000):  # in parts, as the indexes take many times the text's memory
        b = min(a + 10_000, n)
        owner = np.repeat(np.arange(a, b), length[a:b])
        symbols[np.arange(edge[a], edge[b]) + (first - edge[:-1])[owner], owner] = data[edge[a]:edge[b]]
    del data
    column = np.arange(columns)[:, None]
    owned = (column >= first) & (column < first + head["windows"])
    rank = np.empty(n, dtype=np.int64)
    rank[_reading_order(table, head)] = np.arange(n)
    marked = repeated_windows(symbols, owned, rank, size)
    hit = np.flatnonzero(marked.any(axis=0))
    cuts = np.cumsum([0] + [len(b) // _HEAD.itemsize for b in blobs])
    ends = np.searchsorted(hit, cuts)
    out = []
    for i in range(len(blobs)):
        own = hit[ends[i]:ends[i + 1]]
        which, offset = np.nonzero(marked[:, own].T)
        out.append((head["at"][own][which] + offset - first[own][which]).astype("<i8").tobytes())
    return pa.table({"grp": table.column("grp"), "marks": pa.array(out, pa.binary())})


def _mark_windows(table: pa.Table) -> pa.Table:
    """Positions of the windows sent to a bucket that occur earlier in another group."""
    blobs = table.column("heads").to_pylist()
    head = np.frombuffer(b"".join(blobs), _WINDOW)
    order = _reading_order(table, head, head["hash"])
    marked = np.zeros(len(head), dtype=bool)
    marked[order[1:]] = head["hash"][order[1:]] == head["hash"][order[:-1]]
    ends = np.cumsum([len(b) // _WINDOW.itemsize for b in blobs])
    parts = np.split(np.arange(len(head)), ends[:-1])
    return pa.table({"grp": table.column("grp"), "marks": pa.array(
        [head["at"][own[marked[own]]].tobytes() for own in parts], pa.binary())})


def remove_earlier_strings(docs: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 100) -> DataFrame:
    """``docs`` with each byte marked that a string of ``size`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller id, or in the same one before it;
    matches never cross documents. All columns of ``docs`` are returned, and
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining UTF-8 bytes; input columns of these names are replaced. A NULL text
    is empty. Documents without an id come last; of those that share an id, the
    order is fixed by a hash of the text.
    """
    buckets = exchange.parts(docs, text)
    dealt = exchange.deal(docs, text, buckets).withColumn("id", F.col("rest").getField(id_column).cast("long")) \
        .withColumn("tie", F.xxhash64("text"))

    crowd = CROWD

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        return _ask(_Group(table, size), key[0].as_py(), buckets)

    def windows(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        return _ask_windows(table, answer, key[0].as_py(), buckets, size)

    def stretches(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        return _send(_Group(table, size), answer, key[0].as_py(), buckets, size)

    def mark(key: tuple, table: pa.Table) -> pa.Table:
        kind = key[0].as_py() // buckets
        if kind == _FOUND:
            return table.select(["grp", "heads"]).rename_columns(["grp", "marks"])
        return _mark_windows(table) if kind == _WINDOWS else _mark(table, size)

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        group = _Group(table, size)
        found = np.frombuffer(b"".join(marks.column("marks").to_pylist()), "<i8")
        local = group.windows_of(np.flatnonzero(group.seen))
        marked = np.sort(np.concatenate([found, local]))
        kept, removed, spans = [], [], []
        for i, j in arrays.slices(group.offsets, _SLICE):
            base, end = group.offsets[i], group.offsets[j]
            gone = arrays.covered(marked[slice(*np.searchsorted(marked, [base, end]))] - base, size, int(end - base))
            for a, b in zip(group.offsets[i:j], group.offsets[i + 1:j + 1], strict=True):
                own = gone[a - base:b - base]
                kept.append(group.data[a:b][~own].tobytes())
                removed.append(int(own.sum()))
                spans.append(int(own[:1].sum() + np.count_nonzero(own[1:] & ~own[:-1])))
        return pa.table({
            "text": group.table.column("text"), "rest": group.table.column("rest"),
            "n_bytes": pa.array(np.diff(group.offsets)), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    groups = dealt.groupBy("grp")
    answer = groups.applyInArrow(anchors, f"{exchange.SENT}, stretches binary").groupBy("bucket") \
        .applyInArrow(lambda t: _judge(t, crowd), exchange.ANSWER)
    shared = exchange.answers(groups.cogroup(answer.groupBy("grp")).applyInArrow(windows, exchange.SENT))
    answer = answer.unionByName(shared.withColumn("bucket", F.col("bucket") + _WINDOWS * buckets))
    sent = groups.cogroup(answer.groupBy("grp")).applyInArrow(stretches, "bucket int, grp int, heads binary, texts binary")
    marks = sent.groupBy("bucket").applyInArrow(mark, "grp int, marks binary")
    done = groups.cogroup(marks.groupBy("grp")).applyInArrow(
        cut, exchange.schema(dealt, "n_bytes long, n_removed long, n_spans long, kept binary"))
    return exchange.undeal(done, docs, text, **{c: F.col(c) for c in ("n_bytes", "n_removed", "n_spans", "kept")})
