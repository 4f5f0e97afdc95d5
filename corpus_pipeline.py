"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Every stage takes (spark, docs, folder) and works on all that the stage before it
kept; ``folder`` holds the tables ``labels`` and ``benchmark``. Its result is written
as Parquet and read again as the next stage's input, so a lost executor costs one
stage at most. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe, contamination, jaccard, quality, substrings
from shelfscope.session import new_work_dir


def _beside(docs: DataFrame, names: tuple[str, ...], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs``, even those that are called like the ``names`` it adds."""
    done = change(docs.withColumnsRenamed({n: f"own {n}" for n in names}))
    return done.select(*[F.col(f"own {c}" if c in names else f"`{c}`").alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rule ensemble scores below one half.

    NULL and empty texts are scored by their statistics like all others. Rows
    without an id are scored as well, but teach nothing.
    """
    rules = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _beside(docs, ("score",), lambda d: quality.score(d, rules).filter("score >= 0.5"))


def _row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``row_key``: the id, or a hash of id and text where an id is missing or repeated."""
    target = new_work_dir(spark, "repeated-ids")
    docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").write.parquet(target)
    unclear = spark.read.parquet(target).select(F.col("doc_id").alias("unclear_id"), F.lit(True).alias("unclear"))
    if unclear.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    return docs.join(unclear, F.col("doc_id").eqNullSafe(F.col("unclear_id")), "left").select(
        *docs.columns, F.when(F.col("unclear"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")).alias("row_key"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest id.

    Rows that share an id, or have none, are documents of their own, judged by
    their texts; of rows with the same id and text, one stays.
    """
    keyed = _row_keys(spark, docs)
    groups = jaccard.similar_documents(keyed, id_column="row_key")
    target = new_work_dir(spark, "similar")
    groups.groupBy("row_key").agg(F.min("component_id").alias("first"), F.count("*").alias("n")) \
        .filter("row_key != first or n > 1").write.parquet(target)
    found = spark.read.parquet(target)
    several = found.filter("row_key = first").select("row_key")
    once = keyed.join(found.select("row_key"), "row_key", "left_anti").select(docs.columns)
    if several.isEmpty():
        return once
    return once.unionByName(keyed.join(several, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words that occur more than once; ``n_chars`` follows the text. NULL texts stay NULL."""
    def cut(own: DataFrame) -> DataFrame:
        done = substrings.remove_repeated_passages(own)
        if "n_chars" not in docs.columns:
            return done
        return done.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text"))
                               .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))

    return _beside(docs, ("n_words", "n_removed", "removed_spans"), cut)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; NULL and empty texts stay."""
    return contamination.remove_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids (packed 32-bit integers) and their number.

    NULL and empty texts have no ids. Columns named ``token_ids`` or ``n_tokens`` are replaced.
    """
    return bpe.encode_texts(docs, bpe.read_vocabulary()) \
        .withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_leaked_tests),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        target = new_work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
