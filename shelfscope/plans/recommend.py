"""Product recommendations from the similar-product links of what a customer reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from shelfscope.functions.skew import PairTable, hot_keys, join_splitting_hot_keys, salted


def recommend_products(review: DataFrame, product_similar: DataFrame, product: DataFrame,
                       k: int = 10) -> DataFrame:
    """Per customer, up to k stored products not reviewed yet, those most often linked first.

    ``n_links`` counts the reviewed products that list the recommended one as
    similar; ties go to the lower sales rank (NULL last), then to the smaller asin.
    A customer's reviewed products travel through the same grouping as the
    candidates, which rules them out without another join. All of a customer meets in one
    task, but for customers with very many reviews.
    """
    ranks = product.select(F.col("asin").alias("similar_asin"), "salesrank")
    links = join_splitting_hot_keys(product_similar.select("asin", "similar_asin").distinct(), ranks, "similar_asin")
    reviewed = PairTable(review.filter("asin is not null"), "asin", "customer_id", keep=False)
    candidates = reviewed.join(links).select(
        "customer_id", F.col("similar_asin").alias("asin"), "salesrank", F.lit(False).alias("seen"))
    seen = reviewed.rows.select("customer_id", "asin", F.lit(None).cast("int").alias("salesrank"), F.lit(True).alias("seen"))
    rows, on = salted(candidates.unionByName(seen), "customer_id", "asin", hot_keys(review, "customer_id"))
    open_ones = rows.repartition(*on).groupBy(*on, "asin").agg(
        F.count("*").alias("n_links"), F.max("salesrank").alias("salesrank"), F.max("seen").alias("seen")) \
        .filter(~F.col("seen"))
    w = W.partitionBy("customer_id").orderBy(F.desc("n_links"), F.asc_nulls_last("salesrank"), F.asc("asin"))
    return open_ones.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k) \
        .select("customer_id", "pos", "asin", "n_links")
