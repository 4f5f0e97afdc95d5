"""Near-duplicate embeddings through binary codes of randomly rotated vectors.

A unit vector is rotated at random and its signs are kept as a code, with a
correction factor: the inner product of the rotated vector with its own code. From
the code and the factor, the inner product with any other vector is estimated
without bias and with a confidence bound. Two uses are made of the codes:

* Parts of them are table keys. Vectors at the wanted angle agree on each bit
  with a known probability, from which the number of tables follows. As the keys
  share their bits, about three of a thousand pairs at the threshold are missed
  among 50,000 vectors and one of a hundred among 100 million; closer pairs are
  missed far more rarely.
* Within a bucket, only pairs whose bound reaches the threshold are computed
  exactly, in double precision; the exact cosine alone decides.

Equal vectors are compared once. Buckets with many vectors are split into
blocks, and each pair of blocks is a task of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shelfscope.functions.components import connected_components
from shelfscope.session import new_work_dir

ROTATIONS = 4
MISSED = 1e-3
#: Half-width of the confidence bounds in standard errors.
WIDTH = 6.0
BLOCK = 2000


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    """Random orthogonal matrices side by side, the same in every task."""
    rng = np.random.default_rng(size)
    return np.concatenate([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(ROTATIONS)], axis=1)


def plan_tables(vectors: int, least: float) -> tuple[int, int]:
    """Bits of a key and number of tables for so many vectors and cosine ``least``."""
    agree = 1 - math.acos(least) / math.pi
    bits = max(6, min(40, round(math.log2(max(vectors, 1))) - 6))
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree ** bits))


def _choice(size: int, bits: int, tables: int) -> np.ndarray:
    """The bits of the code that make up each table's key."""
    rng = np.random.default_rng(bits)
    width = size * ROTATIONS
    return np.stack([rng.choice(width, bits, replace=width < bits) for _ in range(tables)])


def _keys(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    signs = vectors @ _rotation(vectors.shape[1]) > 0
    weight = 1 << np.arange(bits, dtype=np.int64)
    return np.stack([signs[:, own] @ weight for own in _choice(vectors.shape[1], bits, tables)], axis=1)


def _unit(blobs: list[bytes], size: int) -> np.ndarray:
    """Unit vectors of ``size`` components, given as the bytes of single or double precision values."""
    kind = np.float32 if len(blobs[0]) == 4 * size else np.float64
    v = np.frombuffer(b"".join(blobs), kind).reshape(len(blobs), size).astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of unit vectors whose cosine is at least ``least``."""
    size = a.shape[1]
    turn = _rotation(size)[:, :size]
    rotated = a @ turn
    code = np.where(rotated > 0, 1.0, -1.0) / math.sqrt(size)
    factor = np.einsum("ij,ij->i", rotated, code)
    estimate = code @ (b @ turn).T / factor[:, None]
    error = WIDTH * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(size - 1, 1))
    i, j = np.nonzero(estimate + error[:, None] >= least - 1e-9)
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 100_000]], b[j[k:k + 100_000]])
                            for k in range(0, max(len(i), 1), 100_000)])
    return i[exact >= least], j[exact >= least]


def _compare(rows: pa.Table, least: float, bits: int, tables: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """For each task within ``rows``: ids, links found there, and links that connect them."""
    keys = np.stack([np.asarray(rows.column(c)) for c in ("bucket", "nth", "size", "low", "high")])
    order = np.lexsort(keys)
    for part in np.split(order, np.flatnonzero(np.any(np.diff(keys[:, order], axis=1) != 0, axis=0)) + 1):
        if len(part) < 2:
            continue
        t = rows.take(pa.array(part))
        own, low, high, nth = (np.asarray(t.column(c)) for c in ("own", "low", "high", "nth"))
        v = _unit(t.column("vector").to_pylist(), t.column("size")[0].as_py())
        ids, copies = np.asarray(t.column("id")), np.asarray(t.column("copies"))
        left = np.flatnonzero(own == low)
        right = left if low[0] == high[0] else np.flatnonzero(own == high)
        if not len(left) or not len(right):
            continue
        i, j = close_pairs(v[left], v[right], least)
        i, j = left[i], right[j]
        if low[0] == high[0]:
            i, j = i[i < j], j[i < j]
        if len(i):  # a pair counts in the first table that holds both
            codes = _keys(v, bits, tables)[:, :nth[0]]
            new = np.concatenate([~np.any(codes[i[k:k + 100_000]] == codes[j[k:k + 100_000]], axis=1)
                                  for k in range(0, len(i), 100_000)])
            i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        label, edges = np.arange(len(ids)), []
        for x, y in zip(i.tolist(), j.tolist(), strict=True) if len(i) < 4 * len(ids) else _rows(i, j):
            if np.any(label[x] != label[y]):
                for z in np.unique(label[y]).tolist():
                    if z != label[x]:
                        edges.append((ids[x], ids[z]))
                        label[label == z] = label[x]
        yield ids, links.astype(np.int64), edges


def _rows(i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(i, kind="stable")
    i, j = i[order], j[order]
    cuts = np.flatnonzero(np.diff(i)) + 1
    for first, part in zip(i[np.concatenate(([0], cuts))].tolist(), np.split(j, cuts), strict=True):
        yield first, part


def link_embeddings(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                    least: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``least``.

    Returns the id of each row, ``n_links`` (how many other rows it links to),
    ``component_id`` (the smallest id reachable by links, itself included) and
    ``kept`` (whether that is its own). Vectors that are NULL, empty or zero or have
    a NULL or non-finite component link with nothing, nor do vectors of
    different length; rows without an id link with nothing and have NULL in the last
    two columns. Different vectors that share an id are one vertex: each of its rows
    shows the links of all. Other columns are ignored.
    """
    spark = rows.sparkSession
    value = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double") + F.lit(0.0))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    every = rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), value.alias("v")) \
        .withColumn("v", F.when(F.col("id").isNotNull() & fine, F.col("v"))) \
        .withColumn("same", F.when(F.col("v").isNotNull(), F.struct(F.xxhash64("v").alias("a"), F.hash("v").alias("b"))))
    folder = new_work_dir(spark, "embeddings")
    every.filter("v is not null").groupBy("same").agg(F.min(F.struct("id", "v")).alias("r"), F.count("*").alias("copies")) \
        .select("same", "r.*", "copies").write.parquet(f"{folder}/single")
    single = spark.read.parquet(f"{folder}/single")
    bits, tables = plan_tables(single.count(), least)
    # Vectors travel in the precision they came in, once per table.
    kind = np.float32 if rows.schema[vector].dataType.elementType == FloatType() else np.float64

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.asarray(lists.value_lengths())
            flat, edge = np.asarray(lists.flatten(), dtype=kind), np.concatenate(([0], np.cumsum(sizes)))
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                blobs = [flat[edge[k]:edge[k + 1]].tobytes() for k in at]
                keys = _keys(_unit(blobs, size), bits, tables)
                few = pa.array(at)
                for nth in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(few), batch.column(2).take(few), pa.array(blobs, pa.binary()),
                         pa.array(np.full(len(at), size), pa.int32()), pa.array(np.full(len(at), nth), pa.int32()),
                         pa.array(keys[:, nth])], names=["id", "copies", "vector", "size", "nth", "bucket"])

    dealt = single.select("id", "v", "copies").mapInArrow(
        deal, "id long, copies long, vector binary, size int, nth int, bucket long")
    where = ["size", "nth", "bucket"]
    blocks = dealt.groupBy(*where).count().filter(F.col("count") > BLOCK) \
        .select(*where, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = dealt.join(blocks, where, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("own", F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")) \
        .withColumn("task", F.pmod(F.xxhash64(*where, "low", "high"), F.lit(tasks)))

    def compare(table: pa.Table) -> pa.Table:
        out = []
        for ids, links, edges in _compare(table, least, bits, tables):
            out += [(int(i), int(n), None) for i, n in zip(ids, links, strict=True) if n]
            out += [(int(a), 0, int(b)) for a, b in edges]
        return pa.table({n: pa.array([r[k] for r in out], pa.int64()) for k, n in enumerate(("id", "links", "other"))})

    split.groupBy("task").applyInArrow(compare, "id long, links long, other long").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    joined = connected_components(found.filter("other is not null").select("id", "other"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = single.select("same", "id", "copies").join(links, "id", "left").join(joined, "id", "left") \
        .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "id").alias("component"))
    return every.select("id", "same").join(groups, "same", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component", "id")).alias("kept"))
