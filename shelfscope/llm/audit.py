"""How a corpus's filters overlap, and what each removes in every order of applying them.

A document that breaks several filters is removed by whichever comes first, so
counts of one order say little about a filter. Here every document becomes a
bit mask of the filters it fails. The masks are counted per part of the corpus,
and all orders follow from these few counts.

One filter, the repeated text, depends on other documents. A counting Bloom
filter over all texts comes first: a text that meets a counter of one is
unique. Only the others are shuffled, whole, to find the smallest id of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.session import new_work_dir

#: Counters that each text raises, and counters per text.
PROBES, COUNTERS_PER_TEXT = 4, 16
#: The broadcast marks take at most this many bytes. With more texts than they serve
#: well, more unique texts are shuffled; results don't change.
MOST_MARK_BYTES = 1 << 27


def text_conditions(text: Column) -> dict[str, Column]:
    """The filters that look at one text: short (A), repetitive (B), capitals (C), symbols (D)."""
    words = F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def _counters(hashes: Column, size: int) -> Column:
    """The counters of a text: equal steps from a start, both taken from its hash."""
    start, step = hashes.bitwiseAND(F.lit(size - 1)), F.shiftrightunsigned(hashes, 32).bitwiseOR(F.lit(1))
    return F.array(*[(start + step * k).bitwiseAND(F.lit(size - 1)) for k in range(PROBES)])


def repeated_marks(hashes: DataFrame) -> np.ndarray:
    """One bit per counter of a Bloom filter over the column ``hash``: whether it was raised twice or more."""
    texts = hashes.count()
    size = 1 << min(max(texts * COUNTERS_PER_TEXT, 1 << 15).bit_length(), (8 * MOST_MARK_BYTES).bit_length() - 1)
    raised = hashes.select(F.explode(F.array_distinct(_counters(F.col("hash"), size))).alias("counter")) \
        .groupBy("counter").count().filter("count > 1")
    marks = np.zeros((size // 32768, 4096), np.uint8)
    for row in raised.groupBy(F.expr("counter div 32768").alias("block")) \
            .agg(F.expr("bitmap_construct_agg(counter % 32768)").alias("bits")).collect():
        marks[row.block] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel()


def may_repeat(marks: np.ndarray, like: DataFrame):
    """A function of a hash column: False where the text is certainly unique."""
    shared = like.sparkSession.sparkContext.broadcast(marks)
    last = np.int64(8 * len(marks) - 1)

    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bits = shared.value
        for batch in batches:
            hashes = batch.to_numpy(np.int64)
            start, step = hashes & last, (hashes >> 32 & 0xFFFFFFFF) | 1
            found = np.ones(len(start), bool)
            for k in range(PROBES):
                at = (start + step * k) & last
                found &= (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            yield pd.Series(found)

    return F.pandas_udf(look_up, "boolean")


def failed_filters(docs: DataFrame, conditions: Callable[[Column], dict[str, Column]] = text_conditions,
                   id_column: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(``id``, ``part``, ``mask``) of every document: bit i is set if it fails the i-th filter.

    ``conditions`` gives the filters on one text, in order. The bit after theirs
    stands for repetition: another document with a smaller id has the same text.
    NULL texts and parts count as empty ones. A document without an id, or
    with the smallest, isn't repeated. Other columns are ignored.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(f"`{id_column}`").alias("id"),
                      F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                      F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    failed = list(conditions(F.col("text")).values())
    mask = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failed)), F.lit(0))
    folder = new_work_dir(spark, "audit")
    own.select("id", "part", mask.alias("mask"), F.xxhash64("text").alias("hash")).write.parquet(f"{folder}/flags")
    flags = spark.read.parquet(f"{folder}/flags")

    possible = may_repeat(repeated_marks(flags.select("hash")), docs)
    own.filter(possible(F.xxhash64("text"))).groupBy("text").agg(F.min("id").alias("id")) \
        .select("id", F.xxhash64("text").alias("hash"), F.lit(True).alias("first")).write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts").filter("id is not null").distinct()
    repeated = F.col("possible") & F.col("id").isNotNull() & F.col("first").isNull()
    return flags.withColumn("possible", possible("hash")).join(firsts, ["id", "hash"], "left") \
        .select("id", "part", (F.col("mask") + F.when(repeated, 1 << len(failed)).otherwise(0)).alias("mask"))


def count_masks(flags: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents per ``part`` and ``mask``: all (``n``), of good quality (``good``) and toxic (``toxic``).

    A document is good or toxic if any row of ``labels`` with its id says so (1).
    """
    marked = labels.filter(F.col(f"`{id_column}`").isNotNull()).groupBy(F.col(f"`{id_column}`").alias("id")) \
        .agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")])
    # Rows without an id match no label; the salt keeps them from meeting in one task.
    salt = F.when(F.col("id").isNull(), F.floor(F.rand(1) * 1000)).otherwise(0)
    return flags.withColumn("salt", salt).join(marked.withColumn("salt", F.lit(0).cast("long")), ["id", "salt"], "left") \
        .groupBy("part", "mask").agg(F.count("*").alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"),
                                     F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def order_effects(masks: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What each filter does at its step of every order, for each part.

    ``masks`` is the result of ``count_masks``, ``names`` a letter for each bit.
    Returns one row per ``part``, ``filter_order`` and ``step`` (from 1) with
    ``kept`` after the step, ``removed`` in it, ``redundant`` (fails, but was removed
    earlier), ``unique_fails`` (fails this filter alone), ``good_lost``, ``toxic_lost``
    and ``shapley``, the filter's ``removed`` summed over all orders. The number of
    rows grows with the factorial of the number of filters.
    """
    spark, n = masks.sparkSession, len(names)
    steps, settings = [], set()
    for order in permutations(range(n)):
        before = 0
        for step, bit in enumerate(order):
            steps.append(("".join(names[i] for i in order), step + 1, 1 << bit, before))
            settings.add((1 << bit, before))
            before |= 1 << bit
    # A filter's effect depends on which filters came before it, not on their order.
    roles = [(mask, bit, before, factorial(n) // mask.bit_count() if mask & bit else 0)
             for mask in range(1 << n) for bit, before in settings]
    roles = spark.createDataFrame(roles, "mask int, bit int, before int, share int")
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    present = F.col("mask").bitwiseAND(F.col("before")) == 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    effects = masks.join(F.broadcast(roles), "mask").groupBy("part", "bit", "before").agg(
        total(present & ~fails).alias("kept"), total(present & fails).alias("removed"),
        total(~present & fails).alias("redundant"), total(F.col("mask") == F.col("bit")).alias("unique_fails"),
        total(present & fails, "good").alias("good_lost"), total(present & fails, "toxic").alias("toxic_lost"),
        F.sum(F.col("n") * F.col("share")).alias("shapley"))
    steps = spark.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    return effects.join(F.broadcast(steps), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
