"""Each corpus operator applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import (
    alignment,
    audit,
    bpe,
    contamination,
    embeddings,
    jaccard,
    language,
    licenses,
    quality,
    substrings,
    suffixes,
    urls,
    warc,
)
from shelfscope.session import new_work_dir

WHITE_SPACE = r"[ \x09-\x0D]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _joined_words(text: Column) -> Column:
    """Words of a text joined by single spaces."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), F.lit(" "))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of 35 words that occur elsewhere are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    done = substrings.remove_repeated_passages(docs, size=35)
    return done.select("doc_id", "n_words", "n_removed",
                       F.sha2(_joined_words(F.col("text")), 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    vocabulary = bpe.read_vocabulary()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ids = bpe.encode_texts(docs, vocabulary).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode_texts(ids, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), words=5, percent=75)


def _remainder(divisor: int) -> Column:
    """A fixed part of the documents: the remainder of their id's checksum; -1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by allow and block rules."""
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
    return urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules) \
        .select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rules = quality.train(docs, _table(spark, folder, "labels").filter(_remainder(3) != 1))
    return quality.score(docs, rules).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    filters = language.train(docs.filter(_remainder(4) != 2))
    return language.identify(docs.select("doc_id", "text"), filters).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    directory, archives = warc.archive_pages(_table(spark, folder, "pages"))
    return warc.read_archives(directory, archives) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark table."""
    return contamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return embeddings.link_embeddings(_table(spark, folder, "embeddings"), least=0.95)


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in each document once strings of 100 bytes that occur earlier are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return suffixes.remove_earlier_strings(docs, size=100) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    target = new_work_dir(spark, "aligned")
    alignment.align_texts(docs, alignment.read_vocabularies()).withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))) \
        .drop("groups").write.parquet(target)
    aligned = spark.read.parquet(target)
    return alignment.rate_links(aligned, alignment.count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order of applying them."""
    flags = audit.failed_filters(_table(spark, folder, "documents"))
    return audit.order_effects(audit.count_masks(flags, _table(spark, folder, "labels")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents name, and where three set phrases stand in them."""
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = licenses.find_phrases(_table(spark, folder, "documents"),
                                  [(label, phrase) for phrase, label in phrases.items()] + licenses.NOTICES)

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    base = F.filter("spans", lambda s: s["phrase"].isin(*phrases))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        *[f(F.transform(base, lambda s: s["first"])).cast("long").alias(name)
          for f, name in ((F.array_min, "first_word"), (F.array_max, "last_word"))],
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
