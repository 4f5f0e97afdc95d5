"""Structured Streaming jobs over review rows arriving as Parquet files.

Rows may arrive in any order and late rows are never dropped, so the
aggregations keep state for every key (no watermark); the session's state
store should be RocksDB for large key counts. Each job writes through an
idempotent sink and is restartable from its checkpoint folder; the matching
``*_table`` function reads the current result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions.numeric import exact_mean_rounded
from shelfscope.plans.reports import products_with_group, top_reviewers_from_counts
from shelfscope.schemas import REVIEW
from shelfscope.streaming.sinks import BatchFolderSink, KeyedUpdateSink

REVIEW_DDL = "asin string, customer_id string, review_date date, rating int, " \
             "votes int, helpful int"


def review_stream(spark: SparkSession, source: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of review rows from Parquet files at ``source`` (folder or glob)."""
    reader = spark.readStream.schema(REVIEW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool,
           mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink.write) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --------------------------------------------------------------------------
# Daily mean rating per product
# --------------------------------------------------------------------------


def start_daily_avg_rating(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                           compact_every: int | None = None) -> StreamingQuery:
    """Keep running sums per (asin, review_date); compact them after every ``compact_every`` batches."""
    agg = stream.groupBy("asin", "review_date").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_cnt"),
        F.count(F.lit(1)).alias("n_reviews"))
    return _start(agg, KeyedUpdateSink(out, ["asin", "review_date"], compact_every), checkpoint, available_now)


def compact_updates(spark: SparkSession, out: str, keys: list[str]) -> int:
    """Snapshot a job's current rows so later reads skip the older update batches."""
    return KeyedUpdateSink(out, keys).compact(spark)


def daily_avg_rating_table(spark: SparkSession, out: str) -> DataFrame:
    cur = KeyedUpdateSink(out, ["asin", "review_date"]).read(spark)
    return cur.select("asin", "review_date",
                      exact_mean_rounded(F.col("rating_sum"), F.col("rating_cnt")).alias("avg_rating"),
                      "n_reviews")


# --------------------------------------------------------------------------
# Top reviewers per product group
# --------------------------------------------------------------------------


def start_group_reviewer_counts(stream: DataFrame, product: DataFrame, product_group: DataFrame,
                                out: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Running review counts per (group name, customer) of a stream joined to static tables."""
    groups = products_with_group(product, product_group).select("asin", "group_name")
    counts = stream.join(groups, "asin").groupBy("group_name", "customer_id") \
        .agg(F.count(F.lit(1)).alias("num_reviews"))
    return _start(counts, KeyedUpdateSink(out, ["group_name", "customer_id"]), checkpoint,
                  available_now)


def top_reviewers_table(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    counts = KeyedUpdateSink(out, ["group_name", "customer_id"]).read(spark)
    return top_reviewers_from_counts(counts, k)


# --------------------------------------------------------------------------
# Reviews and distinct reviewers per day
# --------------------------------------------------------------------------


def start_reviews_per_day(stream: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running counts per (review_date, customer_id): exact distinct reviewers per day."""
    counts = stream.groupBy("review_date", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, KeyedUpdateSink(out, ["review_date", "customer_id"]), checkpoint,
                  available_now)


def reviews_per_day_table(spark: SparkSession, out: str) -> DataFrame:
    cur = KeyedUpdateSink(out, ["review_date", "customer_id"]).read(spark)
    return cur.groupBy("review_date").agg(
        F.sum("n").alias("n_reviews"),
        F.count(F.col("customer_id")).alias("n_customers"))


# --------------------------------------------------------------------------
# Validation with quarantine
# --------------------------------------------------------------------------


def review_reason(stream: DataFrame, product: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, NULL when the row passes."""
    asins = product.select("asin").filter(F.col("asin").isNotNull()).distinct() \
        .withColumn("_known_asin", F.lit(True))
    customers = reviewer.select("customer_id").filter(F.col("customer_id").isNotNull()) \
        .distinct().withColumn("_known_customer", F.lit(True))
    flagged = stream.join(asins, "asin", "left").join(customers, "customer_id", "left")
    reason = (F.when(F.col("asin").isNull() | F.col("customer_id").isNull()
                     | F.col("review_date").isNull(), "null_key")
              .when(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), "rating_range")
              .when(F.col("_known_asin").isNull(), "unknown_product")
              .when(F.col("_known_customer").isNull(), "unknown_customer"))
    return flagged.select("asin", "customer_id", "review_date", "rating", "votes", "helpful",
                          reason.alias("reason"))


def start_review_validation(stream: DataFrame, product: DataFrame, reviewer: DataFrame,
                            clean: str, quarantine: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Route passing rows to ``clean`` and failing rows, with a reason, to ``quarantine``."""
    judged = review_reason(stream, product, reviewer)
    clean_sink, bad_sink = BatchFolderSink(clean), BatchFolderSink(quarantine)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean_sink.write(batch.filter(F.col("reason").isNull()).drop("reason"), batch_id)
            bad_sink.write(batch.filter(F.col("reason").isNotNull()), batch_id)
        finally:
            batch.unpersist()

    writer = judged.writeStream.outputMode("append").foreachBatch(route) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()


def quarantine_table(spark: SparkSession, quarantine: str) -> DataFrame:
    return BatchFolderSink(quarantine).read(spark, REVIEW_DDL + ", reason string")


def clean_table(spark: SparkSession, clean: str) -> DataFrame:
    return BatchFolderSink(clean).read(spark, REVIEW_DDL)
