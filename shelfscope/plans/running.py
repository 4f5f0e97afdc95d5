"""Review counts per customer that grow with a catalog instead of being counted anew.

The counts are stored beside the catalog, under the number of the commit they
describe. After an append only its new reviews are read. Reviews whose product isn't
stored are kept apart, as a later append may bring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.skew import PairTable
from shelfscope.plans.reports import top_reviewers_from_counts
from shelfscope.sources import catalog as C
from shelfscope.sources.commits import file_system, read_commit

COUNTS = "group_id long, customer_id string, n long"
LOOSE = "asin string, customer_id string, n long"


def _folder(root: str, commit: int) -> str:
    return f"{root}/summaries/reviewers/{commit}"


def _latest(spark: SparkSession, root: str, commits: int) -> int | None:
    """The last commit with stored counts after which rows were only added; None if there is none."""
    for number in range(commits, -1, -1):
        fs, done = file_system(spark, f"{_folder(root, number)}/loose.parquet/_SUCCESS")
        if fs.exists(done):
            return number
        if number:
            change = read_commit(spark, root, number)
            if change.whole or change.below:
                return None
    return None


def _single(reviews: DataFrame) -> DataFrame:
    return reviews.select("asin", "customer_id", F.lit(1).cast("long").alias("n"))


def reviewer_counts(spark: SparkSession, root: str) -> DataFrame:
    """(``group_id``, ``customer_id``, ``n``): reviews per product group and customer of the catalog at ``root``.

    Reads what was counted before and the files that were added since, and stores
    the new counts for the next call.
    """
    now = C.read_catalog(spark, root)
    last, folder = _latest(spark, root, now.state.commits), _folder(root, now.state.commits)
    if last == now.state.commits:
        return spark.read.schema(COUNTS).parquet(f"{folder}/counts.parquet")
    products = now["product"].select("asin", "group_id")
    if last is None:
        rows, counts = _single(now["review"]), None
    else:
        new = [f.path for n in range(last + 1, now.state.commits + 1) for f in read_commit(spark, root, n).files["review"]]
        loose = spark.read.schema(LOOSE).parquet(f"{_folder(root, last)}/loose.parquet")
        rows = loose.unionByName(_single(C.read_table(spark, [], "review", new)))
        counts = spark.read.schema(COUNTS).parquet(f"{_folder(root, last)}/counts.parquet")
    pairs = PairTable(rows, "asin", "customer_id", F.sum("n").alias("n"))
    found = pairs.join(products).select("group_id", "customer_id", "n")
    (found if counts is None else counts.unionByName(found)).groupBy("group_id", "customer_id") \
        .agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/counts.parquet")
    pairs.join(products.select("asin").distinct(), "left_anti").select("asin", "customer_id", "n") \
        .write.mode("overwrite").parquet(f"{folder}/loose.parquet")  # last: its presence marks both as complete
    pairs.drop()
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts.parquet")


def top_reviewers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k customers with the most reviews in each product group, from the stored counts."""
    groups = C.read_catalog(spark, root)["product_group"].withColumnRenamed("name", "group_name")
    return top_reviewers_from_counts(
        reviewer_counts(spark, root).join(groups, "group_id").groupBy("group_name", "customer_id")
        .agg(F.sum("n").alias("num_reviews")), k)
