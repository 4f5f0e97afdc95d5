"""Patterns in the review table: where a product's ratings shift, and where reviews are dense."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from shelfscope.functions.numeric import exact_mean_rounded
from shelfscope.functions.skew import PairTable
from shelfscope.session import drop_work_dir, new_work_dir


#: About how many reviews a task gets.
_TASK_REVIEWS = 1_000_000


def _ratio_order(number: Column, by: Column) -> Column:
    """A value that sorts exactly as number / by: the whole part, then three runs of twelve decimal places.

    Different fractions with denominators below 10^18 differ within these places.
    """
    digits, rest = [], number.cast("decimal(38,0)")
    by = by.cast("decimal(19,0)")
    for _ in range(4):
        digits.append(F.call_function("div", rest, by))
        rest = ((rest % by).cast("decimal(19,0)") * F.lit(10 ** 12).cast("decimal(13,0)")).cast("decimal(38,0)")
    return F.struct(*[d.alias(f"d{i}") for i, d in enumerate(digits)])


def rating_shifts(review: DataFrame) -> DataFrame:
    """The day from which on each product's ratings lie on another level than before.

    Of all days with a rating from 1 to 5 but the first, it is the one that leaves
    the smallest sum of squared differences between each rating and the mean of its
    side, the earliest of equals. Returns ``asin``, ``shift_date``, ``n_before``,
    ``n_after``, ``avg_before`` and ``avg_after``; products whose means never differ
    have no row.

    Ratings are summed by day first, so a window holds the days of one product. The more
    reviews there are, the more tasks share them, so none needs more memory.
    """
    tasks = max(int(review.sparkSession.conf.get("spark.sql.shuffle.partitions")), review.count() // _TASK_REVIEWS)
    # Dealt out before they are summed: a task that reads a file may meet very many days.
    days = review.filter(F.col("rating").between(1, 5)).select("asin", "review_date", "rating") \
        .repartition(tasks, "asin", "review_date").groupBy("asin", "review_date").agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")).repartition(tasks, "asin")
    product = W.partitionBy("asin")
    before = product.orderBy("review_date").rowsBetween(W.unboundedPreceding, -1)
    splits = days.select(
        "asin", "review_date", F.sum("n").over(before).alias("n_before"), F.sum("total").over(before).alias("sum_before"),
        F.sum("n").over(product).alias("n"), F.sum("total").over(product).alias("total")).filter("n_before is not null")
    # The sum of squares is smallest where apart^2 / (n_before * n_after) is largest.
    apart = (F.col("sum_before") * F.col("n") - F.col("total") * F.col("n_before")).cast("decimal(19,0)")
    n_after = F.col("n") - F.col("n_before")
    gain = _ratio_order(apart * apart, F.col("n_before") * n_after)
    earliest = -F.unix_date("review_date")
    best = splits.filter(apart != 0).groupBy("asin").agg(
        F.max_by(F.struct("review_date", "n_before", "sum_before", "n", "total"), F.struct(gain, earliest)).alias("split")) \
        .select("asin", "split.*")
    return best.select(
        "asin", F.col("review_date").alias("shift_date"), "n_before", n_after.alias("n_after"),
        exact_mean_rounded(F.col("sum_before"), F.col("n_before")).alias("avg_before"),
        exact_mean_rounded(F.col("total") - F.col("sum_before"), n_after).alias("avg_after"))


def review_core(review: DataFrame, k: int = 5) -> DataFrame:
    """The reviews among customers and products that all have at least ``k`` partners in the result.

    Weak products and customers are dropped in turns until none is left. Each round
    looks only at the pairs of those just dropped and takes them off the counts of their
    partners; the counts are written to the shared checkpoint folder, and nothing but
    whether any is weak reaches the driver.
    """
    spark = review.sparkSession
    pairs = {"asin": PairTable(review, "asin", "customer_id")}
    pairs["customer_id"] = PairTable(pairs["asin"].rows, "customer_id", "asin")
    folders: dict[str, str] = {}

    def store(column: str, counts: DataFrame) -> DataFrame:
        target = new_work_dir(spark, "core")
        counts.write.parquet(target)
        if column in folders:
            drop_work_dir(spark, folders[column])
        folders[column] = target
        return spark.read.schema(f"{column} string, n long").parquet(target)

    counts = {c: store(c, pairs[other].rows.filter(F.col(c).isNotNull() & F.col(other).isNotNull())
                       .groupBy(c).agg(F.count("*").alias("n")))
              for c, other in (("asin", "customer_id"), ("customer_id", "asin"))}
    column, other, still = "customer_id", "asin", 0
    while still < 2:  # neither side has a weak one
        weak = counts[column].filter(F.col("n") < k).select(column)
        if weak.isEmpty():
            still += 1
        else:
            still = 0
            lost = pairs[column].join(weak).groupBy(other).agg(F.count("*").alias("lost"))
            counts[other] = store(other, counts[other].join(lost, other, "left").select(
                other, (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")))
            counts[column] = store(column, counts[column].filter(F.col("n") >= k))
        column, other = other, column
    for table in pairs.values():
        table.drop()
    return review.join(counts["asin"], "asin", "left_semi").join(counts["customer_id"], "customer_id", "left_semi") \
        .select(review.columns)
