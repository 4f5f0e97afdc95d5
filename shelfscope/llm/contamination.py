"""Finds documents that contain short test items.

The search is an exact prefix filter in a random order of n-grams: a document
that holds the share t of an item's n grams must hold one of the n - ceil(t * n) + 1
that hash lowest, so each item has as many minima as its size requires. Those minima are looked up among all n-grams of all
documents, and each candidate is then verified by exact containment of the words.

Everything is DataFrame operations. Equal texts are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.session import new_work_dir

_BETWEEN = r"[^\p{L}\p{N}]+"


def _grams(text: Column, words: int, make) -> Column:
    """``make(w1, ..., wn)`` for each run of ``words`` words; letters and digits count, case doesn't."""
    split = F.split(F.lower(text), _BETWEEN)
    return F.transform(F.array(split), lambda w: F.when(F.size(w) >= words, F.transform(
        F.sequence(F.lit(0), F.size(w) - words), lambda i: make(*[F.get(w, i + k) for k in range(words)]))))[0]


def _exact(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a written table, so that Spark knows its size when it plans the next join."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _leaks(texts: DataFrame, items: DataFrame, words: int, percent: int) -> DataFrame:
    """(key, item_id, containment) for texts (key, text) and items (item_id, text)."""
    trimmed = F.regexp_replace("text", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    grams = _stored(items.filter(F.col("item_id").isNotNull()).select("item_id", F.explode(
        _grams(trimmed, words, _exact)).alias("gram")).distinct(), "item-grams")
    ordered = grams.select("item_id", F.xxhash64(*[F.split_part("gram", F.lit(" "), F.lit(k + 1))
                                                   for k in range(words)]).alias("hash"))
    sized = ordered.groupBy("item_id").agg(F.sort_array(F.collect_list("hash")).alias("order"),
                                           F.count("*").alias("size"))
    need = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    minima = _stored(sized.select("item_id", F.explode(F.slice("order", F.lit(1), need.cast("int"))).alias("hash")),
                     "item-minima")
    top = minima.agg(F.max("hash")).first()[0]
    probed = texts.select("key", F.explode(_grams(F.col("text"), words, F.xxhash64)).alias("hash"))
    candidates = _stored(probed.filter(F.col("hash") <= F.lit(top)).join(minima, "hash")
                         .select("key", "item_id").distinct(), "leak-candidates")

    some = texts.join(candidates.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    found = some.select("key", F.explode(F.array_distinct(_grams(F.col("text"), words, _exact))).alias("gram"))
    counted = found.join(grams, "gram").groupBy("key", "item_id").agg(F.count("*").alias("both"))
    return counted.join(sized.select("item_id", "size"), "item_id").filter(F.col("both") * 100 >= F.col("size") * percent) \
        .select("key", "item_id", (F.col("both") / F.col("size")).alias("containment"))


def _every_leak(texts: DataFrame, items: DataFrame, words: int, percent: int) -> DataFrame:
    """``_leaks`` for items of any length: one with fewer than ``words`` words is a single n-gram of its own length."""
    number = F.size(F.array_remove(F.split(F.lower("text"), _BETWEEN), ""))
    short = [r[0] for r in items.select(number.alias("n")).filter(F.col("n").between(1, words - 1)).distinct().collect()]
    found = _leaks(texts, items, words, percent)
    for n in sorted(short):
        found = found.unionByName(_leaks(texts, items.filter(number == n), n, percent))
    return found


def _key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Pairs (document id, ``item_id``, ``containment``) where the document holds ``percent`` % of the item's n-grams.

    Words are runs of letters and digits, whatever their case. An item with fewer
    than ``words`` words is found where they all stand in a row. NULL and empty texts
    hold nothing; items without an id or a word are never found. Rows that share an
    item_id are one item. Repeated documents are each reported, a repeated pair
    once. Other columns are ignored.
    """
    own = docs.select(F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text}`").alias("text"))
    wanted = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    leaks = _stored(_every_leak(own.select(_key(F.col("text")).alias("key"), "text"), wanted, words, percent), "leaks")
    return own.select("_id", _key(F.col("text")).alias("key")).join(leaks, "key") \
        .groupBy(F.col("_id").alias(id_column), "item_id").agg(F.max("containment").alias("containment"))


def remove_leaking(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` without the documents that ``find_leaks`` would report; columns and other rows stay as they are."""
    own = docs.select(_key(F.col(f"`{text}`")).alias("key"), F.col(f"`{text}`").alias("text"))
    wanted = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    leaks = _stored(_every_leak(own, wanted, words, percent).select("key").distinct(), "leaks").alias("leaks")
    return docs.alias("docs").join(leaks, _key(F.col(f"docs.`{text}`")) == F.col("leaks.key"), "left_anti")
