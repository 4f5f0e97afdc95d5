"""Counting hashes across a corpus without a row per hash.

Documents are dealt into groups by a hash of id and text. Each group sends its
distinct hashes to buckets, packed into one binary value per bucket, so a
passage that a third of all documents share is sent once per group, not once
per document. A bucket answers each group with one byte per hash: how many
groups hold it. There is a group, and a bucket, for every few megabytes of text,
so the memory a task needs doesn't grow with the corpus. A group sends nothing to
buckets it has no hash for: the rows sent are never more than the hashes.

A hash is a pair: 64 bits that travel, and a second, independent value that
chooses the bucket. Two different strings are confused only if both agree.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text in one group.
GROUP_BYTES = 4 << 20

SENT = "bucket int, grp int, hashes binary"
ANSWER = "grp int, bucket int, spread binary"


def parts(docs: DataFrame, text: str) -> int:
    """Number of groups and of buckets."""
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")).cast("long"))).first()[0]
    return max(1, ceil((size or 0) / GROUP_BYTES))


def deal(docs: DataFrame, text: str, groups: int) -> DataFrame:
    """Columns ``grp``, ``text`` and ``rest``: every other column of ``docs`` in one struct."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(
        F.pmod(F.xxhash64(*[c for c in others if _hashable(docs, c)], F.col(f"`{text}`")),
               F.lit(groups)).cast("int").alias("grp"),
        F.col(f"`{text}`").cast("string").alias("text"),
        F.struct(F.lit(True).alias("_"), *others).alias("rest"))


def _hashable(docs: DataFrame, column: Column) -> bool:
    return "map<" not in docs.select(column).dtypes[0][1]


def schema(dealt: DataFrame, new: str) -> StructType:
    """Schema of dealt documents, without ``grp``, followed by the columns ``new``."""
    return StructType([dealt.schema["text"], dealt.schema["rest"], *StructType.fromDDL(new)])


def undeal(dealt: DataFrame, docs: DataFrame, text: str, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, in their order, followed by or replaced with ``new``."""
    kept = [new.pop(c).alias(c) if c in new else
            F.col("text").alias(c) if c == text else F.col("rest").getField(c).alias(c)
            for c in docs.columns]
    return dealt.select(*kept, *[c.alias(name) for name, c in new.items()])


def arrange(hashes: np.ndarray, place: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes ordered by bucket; where each bucket begins; which one each input is."""
    bucket = ((place >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.lexsort((hashes, bucket))
    h, b = hashes[order], bucket[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (b[1:] != b[:-1])
    which = np.empty(len(h), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return h[new], np.searchsorted(b[new], np.arange(buckets + 1, dtype=np.uint64)), which


def send(grp: int, distinct: np.ndarray, begin: np.ndarray) -> pa.Table:
    """One row per bucket that gets hashes from this group."""
    full = np.flatnonzero(np.diff(begin))
    return pa.table({
        "bucket": pa.array(full, pa.int32()), "grp": pa.array(np.full(len(full), grp), pa.int32()),
        "hashes": pa.array([distinct[begin[i]:begin[i + 1]].tobytes() for i in full], pa.binary())})


def _answer(table: pa.Table) -> pa.Table:
    blobs = table.column("hashes").to_pylist()
    sizes = np.array([len(b) // 8 for b in blobs])
    hashes = np.frombuffer(b"".join(blobs), np.uint64)
    del blobs
    order = np.argsort(hashes)
    h = hashes[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = h[1:] != h[:-1]
    count = np.diff(np.append(np.flatnonzero(new), len(h)))
    level = np.empty(len(h), dtype=np.uint8)
    level[order] = np.repeat(np.minimum(8 * np.log2(count), 255).astype(np.uint8), count)
    ends = np.cumsum(sizes)
    return pa.table({
        "grp": table.column("grp"), "bucket": table.column("bucket"),
        "spread": pa.array([level[e - s:e].tobytes() for s, e in zip(sizes, ends, strict=True)],
                           pa.binary())})


def answers(sent: DataFrame) -> DataFrame:
    """For each hash sent, 8 * log2 of the number of groups that sent it, as one byte; 0: only one."""
    return sent.groupBy("bucket").applyInArrow(_answer, ANSWER)


def read_answers(table: pa.Table, begin: np.ndarray) -> np.ndarray:
    """The answers of all buckets to one group, in the order of its distinct hashes."""
    level = np.zeros(int(begin[-1]), dtype=np.uint8)
    for bucket, blob in zip(table.column("bucket").to_pylist(), table.column("spread").to_pylist(),
                            strict=True):
        level[begin[bucket]:begin[bucket + 1]] = np.frombuffer(blob, np.uint8)
    return level
