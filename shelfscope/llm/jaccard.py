"""Exact join of documents whose sets of word n-grams have a high Jaccard similarity.

Jaccard distance is a metric, so space can be divided around pivots:

1. N-grams are counted over the corpus (see ``exchange``). One that no other
   document holds cannot be shared, which leaves most documents with too few
   to reach any partner.
2. The rest are dealt into regions around pivot n-grams. In one global order,
   rarest first, two similar sets must share one of their first
   n - ceil(t * n) + 1 n-grams; the first names a document's own region, and the
   others are the neighbouring regions its partners may lie in.
3. Inside a region, pivot documents open cells of radius 1 - t. All of a cell
   is linked through its pivot. By the triangle inequality only documents within
   twice the radius can link to its members, so just those are compared again,
   and the remainder is divided in the same way until nothing is left.
4. Neighbouring regions are joined only where they hold documents that are not
   connected yet: first the one where a document has most company, again and
   again while that helps, then all that are left. Regions that overlap are
   joined as one if they fit one block.

Regions with many documents are split into blocks, and each pair of blocks is
a task of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfscope.functions.components import connected_components
from shelfscope.llm import arrays, exchange
from shelfscope.session import new_work_dir

BLOCK = 2000


def _shingles(text: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, with the text each belongs to."""
    data, offsets = arrays.text_bytes(text)
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in arrays.slices(offsets):
        own, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        start, end, first = arrays.find_words(own, at)
        word = arrays.word_hashes(own, start, end, fold_case=True)
        length = np.diff(first)
        starts = np.flatnonzero(arrays.window_starts(first, words))
        h, d = [arrays.window_hashes(word, words)[starts]], [np.searchsorted(first, starts, "right") - 1]
        for n in range(1, words):  # a shorter text is one n-gram
            short = np.flatnonzero(length == n)
            if len(short):
                h.append(arrays.mix(arrays.window_hashes(word, n)[first[short]] + np.uint64(n)))
                d.append(short)
        h, d = np.concatenate(h), np.concatenate(d)
        order = np.lexsort((h, d))
        h, d = h[order], d[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
        hashes.append(h[new])
        owners.append(d[new] + a)
    return np.concatenate(hashes), np.concatenate(owners)


def _place(hashes: np.ndarray) -> np.ndarray:
    return arrays.mix(hashes ^ np.uint64(0xE7037ED1A0B428DB))


def _sets(docs: pa.Table, answer: pa.Table, words: int, percent: int, buckets: int) -> pa.Table:
    """Size and checksum of every set; pivots and shared n-grams of those that can have a partner."""
    hashes, owner = _shingles(docs.column("text"), words)
    _, begin, which = exchange.arrange(hashes, _place(hashes), buckets)
    level = exchange.read_answers(answer, begin)[which]
    shared = (level > 0) | (np.bincount(which, minlength=begin[-1])[which] > 1)
    n = np.bincount(owner, minlength=docs.num_rows)
    check = np.zeros((docs.num_rows, 2), dtype=np.uint64)
    if len(hashes):
        full = np.flatnonzero(n)
        at = np.searchsorted(owner, full)
        for i, salt in enumerate((0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)):
            check[full, i] = np.add.reduceat(arrays.mix(hashes ^ np.uint64(salt)), at)
    hashes, owner, level = hashes[shared], owner[shared], level[shared]
    order = np.lexsort((hashes, level, owner))
    hashes = hashes[order]
    edge = np.searchsorted(owner, np.arange(docs.num_rows + 1))
    prefix = n - (n * percent + 99) // 100 + 1 - (n - np.diff(edge))  # what no one shares comes first
    rows = np.flatnonzero((prefix > 0) & (n > 0))
    pivots, sets = [None] * docs.num_rows, [None] * docs.num_rows
    for i in rows.tolist():
        pivots[i] = hashes[edge[i]:edge[i] + prefix[i]].view(np.int64)
        sets[i] = hashes[edge[i]:edge[i + 1]].tobytes()
    return pa.table({
        "id": docs.column("id"), "n": pa.array(n, pa.int64()),
        "same": pa.array([c.tobytes() for c in check], pa.binary()),
        "pivots": pa.array(pivots, pa.list_(pa.int64())), "shingles": pa.array(sets, pa.binary())})


def _link(ids: list, sizes: np.ndarray, sets: list[bytes], group: list, percent: int) -> list[tuple]:
    """Links that connect all similar sets of one region; ``group`` names what is connected already."""
    flat = np.frombuffer(b"".join(sets), np.uint64)
    values, flat = np.unique(flat, return_inverse=True)
    edge = np.concatenate(([0], np.cumsum([len(s) // 8 for s in sets])))
    parent: dict = {}

    def root(x):
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    links: list[tuple] = []
    held = np.zeros(len(values), dtype=bool)

    def distances(p: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each other set is similar to ``p``, and its distance."""
        held[flat[edge[p]:edge[p + 1]]] = True
        length = edge[others + 1] - edge[others]
        at = np.concatenate(([0], np.cumsum(length)[:-1]))
        index = np.repeat(edge[others] - at, length) + np.arange(int(length.sum()))
        both = np.add.reduceat(held[flat[index]].astype(np.int64), at)
        held[flat[edge[p]:edge[p + 1]]] = False
        union = sizes[p] + sizes[others] - both
        return 100 * both >= percent * union, 1 - both / union

    def join(p: int, q: int) -> None:
        a, b = root(group[p]), root(group[q])
        if a != b:
            parent[a] = b
            links.append((ids[p], ids[q]))

    left, reach = np.argsort(sizes, kind="stable"), 1 - percent / 100 + 1e-9
    while len(left) > 1:
        pivot, left = left[0], left[1:]
        near, far = distances(pivot, left)
        cell, edge_of_cell = left[near], left[~near & (far <= 2 * reach)]
        for q in cell.tolist():
            join(pivot, q)
        far_cell, far_edge = far[near], far[~near & (far <= 2 * reach)]
        for q, d in zip(edge_of_cell.tolist(), far_edge.tolist(), strict=True):
            if len(cell) and root(group[q]) != root(group[pivot]):
                some = cell[far_cell >= d - reach]
                if len(some) and (hit := np.flatnonzero(distances(q, some)[0])).size:
                    join(q, int(some[hit[0]]))
        left = left[~near]
    return links


def _join_regions(table: pa.Table, percent: int) -> pa.Table:
    keys = np.stack([np.asarray(table.column(c)) for c in ("pivot", "low", "high")])
    order = np.lexsort(keys)
    cuts = np.flatnonzero(np.any(np.diff(keys[:, order], axis=1) != 0, axis=0)) + 1
    links = []
    for rows in np.split(order, cuts):
        if len(rows) > 1:
            part = table.take(pa.array(rows))
            links += _link(part.column("id").to_pylist(), np.asarray(part.column("n")),
                           part.column("shingles").to_pylist(), part.column("component").to_pylist(), percent)
    a, b = zip(*links, strict=True) if links else ((), ())
    kind = table.schema.field("id").type
    return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})


def _regions(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each region of ``rows`` (pivot, id, n, component, shingles)."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = rows.groupBy("pivot").count().filter(F.col("count") > BLOCK) \
        .select("pivot", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    split = rows.join(blocks, "pivot", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "id", "n", "component", "shingles")
    kind = rows.schema["id"].dataType
    return split.withColumn("task", F.pmod(F.xxhash64("pivot", "low", "high"), F.lit(4 * tasks))) \
        .groupBy("task").applyInArrow(lambda t: _join_regions(t, percent),
                                      StructType([StructField("a", kind), StructField("b", kind)]))


def _open_regions(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows (id, pivot, component, members) of regions that hold unconnected documents.

    Of regions with the same documents, one stays.
    """
    near = new_work_dir(members.sparkSession, "ngram-regions")
    members.join(joined, "id", "left").select("id", "pivot", F.coalesce("component", "id").alias("component")) \
        .write.parquet(near)
    near = members.sparkSession.read.parquet(near)
    regions = near.groupBy("pivot").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("members"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"),
        F.sum(F.xxhash64("id", F.lit(1)).cast("decimal(20,0)")).alias("who_else")).filter("a != b")
    one = regions.groupBy("members", "who", "who_else").agg(F.min("pivot").alias("pivot"))
    return near.join(one.select("pivot", "members"), "pivot")


def _rooms(near: DataFrame) -> DataFrame:
    """``near`` with regions that share documents merged, where the whole fits one block.

    A document then takes part once, not once per region.
    """
    first = near.groupBy("pivot").agg(F.min("id").alias("first"))
    rooms = connected_components(near.join(first, "pivot").select("id", "first")) \
        .withColumnRenamed("component", "room")
    near = near.join(rooms, "id", "left").withColumn("room", F.coalesce("room", "id"))
    small = near.groupBy("room").agg(F.count_distinct("id").alias("size")).filter(F.col("size") <= BLOCK)
    near = near.join(small, "room", "left")
    return near.select(F.when(F.col("size").isNull(), F.col("pivot")).otherwise(F.xxhash64("room")).alias("pivot"),
                       "id", "component").distinct()


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                      words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by 100 * intersection >= ``percent`` * union of their n-gram sets.

    Returns one row per row of ``docs``: its id, ``n_shingles`` (the size of its
    set) and ``component_id``, the smallest id reachable by links, itself
    included. Texts are read with A-Z as a-z; one with fewer than ``words`` words
    is a single n-gram, and one without words (or NULL) is empty and links with
    nothing. Rows with a NULL id link with nothing and have a NULL component;
    rows that repeat an id are one document with several texts.
    """
    spark = docs.sparkSession
    buckets = exchange.parts(docs, text)
    dealt = exchange.deal(docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text")), "text", buckets) \
        .select("grp", "text", F.col("rest.id").alias("id"))

    def sending(key: tuple, table: pa.Table) -> pa.Table:
        hashes, _ = _shingles(table.column("text"), words)
        distinct, begin, _ = exchange.arrange(hashes, _place(hashes), buckets)
        return exchange.send(key[0].as_py(), distinct, begin)

    answer = exchange.answers(dealt.groupBy("grp").applyInArrow(sending, exchange.SENT))
    kind = dealt.schema["id"].dataType
    form = StructType([StructField("id", kind), *StructType.fromDDL(
        "n long, same binary, pivots array<long>, shingles binary")])
    folder = new_work_dir(spark, "ngram-sets")
    dealt.groupBy("grp").cogroup(answer.groupBy("grp")).applyInArrow(
        lambda left, right: _sets(left, right, words, percent, buckets), form).write.parquet(folder)
    every = spark.read.schema(form).parquet(folder)

    able = every.filter(F.col("pivots").isNotNull() & F.col("id").isNotNull())
    first = able.groupBy("same").agg(F.min("id").alias("first"))
    copies = able.select("id", "same").join(first, "same").filter("id != first").select("id", "first")
    single = able.join(first.select(F.col("first").alias("id"), "same"), ["id", "same"], "left_semi") \
        .select("id", "n", "pivots", "shingles")

    own = _regions(single.select(F.element_at("pivots", 1).alias("pivot"), "id", "n",
                                 F.col("id").alias("component"), "shingles"), percent)
    joined = connected_components(copies.toDF("a", "b").unionByName(own))
    sets, open_rows = single.select("id", "n", "shingles"), None
    while True:
        near = _open_regions(single.select("id", F.explode("pivots").alias("pivot")), joined)
        before, open_rows = open_rows, near.count()
        if not open_rows:
            break
        last = before is not None and open_rows > before / 2
        if not last:  # first only where a document has most company: this connects most of what is left
            near = near.groupBy("id").agg(F.max_by(F.struct("pivot", "component"), F.struct("members", "pivot"))
                                          .alias("r")).select("id", "r.*")
        else:
            near = _rooms(near)
        links = _regions(near.join(sets, "id").select("pivot", "id", "n", "component", "shingles"), percent)
        joined = connected_components(joined.toDF("a", "b").unionByName(links))
        if last:
            break
    return every.select("id", "n").join(joined, "id", "left") \
        .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                F.coalesce("component", "id").alias("component_id"))
