"""Predicting a customer's star rating for a product from past reviews.

A baseline-predictor model: rating ~ mean + product bias + customer bias, with
the biases fitted by a few rounds of regularised alternating least squares.
Each round is two grouped aggregations (per product, per customer), reduced
map-side; the pairs that feed them are kept in two orders, by product and by customer,
so that only biases and sums travel (see ``functions.skew``). No id indexing, no driver-side collection. The fitted
model is three small tables saved as Parquet and can score any later rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.skew import PairTable


@dataclass
class RatingModel:
    """Global mean plus per-product and per-customer biases."""
    mean: DataFrame            # one row: mu
    product_bias: DataFrame    # asin, b_p
    customer_bias: DataFrame   # customer_id, b_c

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` (clipped to 1..5) to rows with asin and customer_id."""
        scored = rows.join(self.product_bias, "asin", "left") \
            .join(self.customer_bias, "customer_id", "left")
        raw = self.mean.select("mu").scalar() + F.coalesce("b_p", F.lit(0.0)) \
            + F.coalesce("b_c", F.lit(0.0))
        return scored.withColumn("prediction", F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw))) \
            .drop("b_p", "b_c")

    def save(self, folder: str) -> None:
        self.mean.write.mode("overwrite").parquet(f"{folder}/mean.parquet")
        self.product_bias.write.mode("overwrite").parquet(f"{folder}/product_bias.parquet")
        self.customer_bias.write.mode("overwrite").parquet(f"{folder}/customer_bias.parquet")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "RatingModel":
        return RatingModel(spark.read.parquet(f"{folder}/mean.parquet"),
                           spark.read.parquet(f"{folder}/product_bias.parquet"),
                           spark.read.parquet(f"{folder}/customer_bias.parquet"))


def valid_ratings(review: DataFrame) -> DataFrame:
    return review.filter(F.col("rating").between(1, 5))


def fit_rating_model(train: DataFrame, rounds: int = 4, reg_product: float = 5.0,
                     reg_customer: float = 5.0) -> RatingModel:
    """Fit biases on rows with asin, customer_id and rating; returns a checkpointed model."""
    by_product = PairTable(train, "asin", "customer_id", F.count("rating").alias("n"), F.sum("rating").alias("total"))
    by_customer = PairTable(by_product.rows, "customer_id", "asin", F.sum("n").alias("n"), F.sum("total").alias("total"))
    mean = by_product.rows.agg((F.sum("total") / F.sum("n")).alias("mu")).checkpoint()
    mu = mean.first()[0] or 0.0

    def bias(pairs: DataFrame, key: str, given: str, name: str, reg: float) -> DataFrame:
        excess = F.col("total") - F.col("n") * (F.lit(mu) + F.col(given))
        return pairs.groupBy(key).agg((F.sum(excess) / (F.sum("n") + reg)).alias(name)).checkpoint()

    cust = prod = None
    for _ in range(rounds):
        known = by_product.rows.withColumn("b_c", F.lit(0.0)) if cust is None else by_customer.join(cust)
        prod = bias(known, "asin", "b_c", "b_p", reg_product)
        cust = bias(by_product.join(prod), "customer_id", "b_p", "b_c", reg_customer)
    by_customer.drop()
    by_product.drop()
    return RatingModel(mean, prod, cust)


def split_by_date(review: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows before ``cutoff`` for training; later valid rows whose product
    and customer both occur in training, one row per review key, for scoring."""
    valid = valid_ratings(review)
    train = valid.filter(F.col("review_date") < F.lit(cutoff).cast("date"))
    later = valid.filter(F.col("review_date") >= F.lit(cutoff).cast("date")) \
        .select("asin", "customer_id", "review_date").distinct()
    held = later.join(train.select("asin").distinct(), "asin", "left_semi") \
        .join(train.select("customer_id").distinct(), "customer_id", "left_semi")
    return train, held


def rating_predictions(review: DataFrame, model_folder: str,
                       cutoff: str = "2006-01-01") -> DataFrame:
    """Train before ``cutoff``, save the model to ``model_folder``, predict held-out keys."""
    spark = review.sparkSession
    train, held = split_by_date(review, cutoff)
    fit_rating_model(train).save(model_folder)
    model = RatingModel.load(spark, model_folder)
    return model.predict(held).select("asin", "customer_id", "review_date", "prediction")
