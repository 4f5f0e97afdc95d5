"""Product scores from which each customer's leniency or harshness is taken out.

Every product has an offset p and every customer an offset c from the mean rating m.
They minimise the sum of (rating - m - p - c)^2 over all reviews, plus ``ridge`` times the
sum of all squared offsets, which draws little-reviewed products to the mean.

With the customers' offsets expressed through the products', one symmetric linear
system for the products is left. Conjugate gradients solve it: each round passes the
search direction from products to customers and back over the table of pairs,
two aggregations in all. The pairs are kept in two orders, by product and by customer, so
that only sums travel. In each row of the system the diagonal exceeds the rest by at least
``ridge``, so the largest remainder divided by it bounds the error of every score,
however many products there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.skew import PairTable
from shelfscope.session import drop_work_dir, new_work_dir


def _weighted(pairs: PairTable, values: DataFrame, key: str, other: str, value: str) -> DataFrame:
    """For each ``other``: the sum of ``value`` over its pairs, each counting as often as it was reviewed."""
    return pairs.join(values.select(key, value)).groupBy(other).agg(F.sum(F.col("n") * F.col(value)).alias("passed"))


def adjusted_product_ratings(review: DataFrame, ridge: float = 5.0, error: float = 1e-5) -> DataFrame:
    """(``asin``, ``n_ratings``, ``score``) of every product with a rating from 1 to 5.

    Repeated reviews each count; other ratings are ignored. Scores are not
    clipped to 1 to 5 and differ from the exact solution by ``error`` at most.
    """
    spark = review.sparkSession
    folder = new_work_dir(spark, "fair-ratings")
    valid = review.filter(F.col("rating").between(1, 5) & F.col("asin").isNotNull() & F.col("customer_id").isNotNull())
    by_product = PairTable(valid, "asin", "customer_id", F.count("*").alias("n"), F.sum("rating").alias("total"))
    pairs = by_product.rows
    by_customer = PairTable(pairs, "customer_id", "asin", F.sum("n").alias("n"))
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    def sums(key: str) -> DataFrame:
        return pairs.groupBy(key).agg(F.sum("n").alias("n"), (F.sum("total") - mean * F.sum("n")).alias("excess"))

    sums("customer_id").select("customer_id", (F.col("n") + ridge).alias("weight"),
                               (F.col("excess") / (F.col("n") + ridge)).alias("own")).write.parquet(f"{folder}/customers")
    customers = spark.read.parquet(f"{folder}/customers")

    def write_round(state: DataFrame, number: int) -> DataFrame:
        """Store (asin, n, x, r, d) with q, the system applied to the search direction d."""
        mine = _weighted(by_product, state, "asin", "customer_id", "d").join(customers, "customer_id") \
            .select("customer_id", (F.col("passed") / F.col("weight")).alias("answer"))
        back = _weighted(by_customer, mine, "customer_id", "asin", "answer")
        state.join(back, "asin").select("asin", "n", "x", "r", "d", ((F.col("n") + ridge) * F.col("d") - F.col("passed"))
                                        .alias("q")).write.parquet(f"{folder}/{number}")
        return spark.read.parquet(f"{folder}/{number}")

    def scaled(r: Column) -> Column:
        return r / (F.col("n") + ridge)

    start = sums("asin").join(_weighted(by_customer, customers, "customer_id", "asin", "own"), "asin") \
        .select("asin", "n", F.lit(0.0).alias("x"), (F.col("excess") - F.col("passed")).alias("r"))
    start.withColumn("d", scaled(F.col("r"))).write.parquet(f"{folder}/start")
    state, number = spark.read.parquet(f"{folder}/start"), 0
    left, fit = state.agg(F.max(F.abs("r")), F.sum(F.col("r") * F.col("d"))).first()
    while left and left > error * ridge:
        done = write_round(state, number)
        step = fit / done.agg(F.sum(F.col("d") * F.col("q"))).first()[0]
        moved = done.select("asin", "n", (F.col("x") + step * F.col("d")).alias("x"),
                            (F.col("r") - step * F.col("q")).alias("r"), "d")
        left, new_fit = moved.agg(F.max(F.abs("r")), F.sum(F.col("r") * scaled(F.col("r")))).first()
        state = moved.withColumn("d", scaled(F.col("r")) + new_fit / fit * F.col("d"))
        if number:
            drop_work_dir(spark, f"{folder}/{number - 1}")
        fit, number = new_fit, number + 1
    by_customer.drop()
    by_product.drop()
    return state.select("asin", F.col("n").alias("n_ratings"), (F.lit(mean) + F.col("x")).alias("score"))
