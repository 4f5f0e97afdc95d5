"""How good recommendations are, measured on what customers reviewed later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from shelfscope.functions.ids import sequential_ids
from shelfscope.plans.recommend import recommend_products
from shelfscope.session import new_work_dir


def popular_products(review: DataFrame, product: DataFrame, customers: DataFrame, k: int = 10,
                     distinct: bool = False) -> DataFrame:
    """(``customer_id``, ``pos``, ``asin``): the ``k`` products with most customers that each one hasn't reviewed.

    All customers share one ranking; only the ranks of what they reviewed differ.
    The first k ranks that are free follow from these, without a list per customer, and
    lie among as many ranks as a customer has products, and k more; only those are kept.
    ``distinct`` says that no customer and product meet twice in ``review``.
    """
    spark = review.sparkSession
    pairs = review.select("asin", "customer_id")
    pairs = pairs if distinct else pairs.distinct()
    most = pairs.groupBy("customer_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    counted = pairs.groupBy("asin").agg(F.count("*").alias("n")).join(product.select("asin"), "asin", "left_semi")
    top = new_work_dir(spark, "popular")
    sequential_ids(counted.withColumn("order", F.struct(-F.col("n"), "asin")), "order", "rank") \
        .select("asin", "rank").filter(F.col("rank") <= k + most).write.parquet(top)
    ranked = spark.read.schema("asin string, rank long").parquet(top)
    own = pairs.join(ranked, "asin").select("customer_id", "rank").join(customers, "customer_id", "left_semi")
    earlier = F.row_number().over(W.partitionBy("customer_id").orderBy("rank"))
    # The j-th reviewed rank r pushes down every position from r - j + 1 on.
    pushed = own.withColumn("free_before", F.col("rank") - earlier).filter(F.col("free_before") < k) \
        .groupBy("customer_id").agg(F.array(*[F.count_if(F.col("free_before") < pos) for pos in range(1, k + 1)]).alias("skipped"))
    none = F.array_repeat(F.lit(0).cast("long"), k)
    return customers.join(pushed, "customer_id", "left") \
        .select("customer_id", F.posexplode(F.coalesce("skipped", none)).alias("before", "skipped")) \
        .select("customer_id", (F.col("before") + 1).alias("pos"), (F.col("before") + 1 + F.col("skipped")).alias("rank")) \
        .join(ranked, "rank").select("customer_id", "pos", "asin")


def _dated_pairs(review: DataFrame, cut: str) -> DataFrame:
    """A row per customer and product, written once: whether there are reviews before ``cut`` (``past``) and after (``later``).

    Numbers stand for the customers; ``tested`` ones have both.
    """
    spark = review.sparkSession
    past = F.col("review_date") < cut
    customer = W.partitionBy("customer_id")
    pairs = review.filter("review_date is not null").repartition("customer_id").groupBy("customer_id", "asin").agg(
        F.bool_or(past).alias("past"), F.bool_or(~past).alias("later")).withColumn("row", F.monotonically_increasing_id())
    folder = new_work_dir(spark, "backtest")
    pairs.select(F.min("row").over(customer).alias("number"), "asin", "past", "later",
                 (F.col("customer_id").isNotNull() & F.bool_or("past").over(customer) & F.bool_or("later").over(customer)).alias("tested")) \
        .withColumnRenamed("number", "customer_id").write.parquet(folder)
    return spark.read.schema("customer_id long, asin string, past boolean, later boolean, tested boolean").parquet(folder)


def backtest_recommendations(review: DataFrame, product_similar: DataFrame, product: DataFrame,
                             cut: str = "2006-01-01", k: int = 10) -> DataFrame:
    """Recommend from the reviews before ``cut`` and count what is reviewed from then on.

    Two methods are compared for every customer with reviews on both sides: links
    between similar products (``similar``), and what most customers reviewed
    (``popular``). Returns a row per ``method`` and ``pos`` with ``n_recommended``, the
    customers who get a recommendation there, and ``n_hits``, those who review it later.
    """
    pairs = _dated_pairs(review, cut)
    past, customers = pairs.filter("past"), pairs.filter("tested").select("customer_id").distinct()
    given = recommend_products(past.filter("tested"), product_similar, product, k).select("customer_id", "pos", "asin") \
        .withColumn("method", F.lit("similar")).unionByName(
            popular_products(past, product, customers, k, distinct=True).withColumn("method", F.lit("popular")))
    bought = pairs.filter("tested and later").select("customer_id", "asin", F.lit(1).alias("hit"))
    counts = given.join(bought, ["customer_id", "asin"], "left").groupBy("method", "pos").agg(
        F.count("*").alias("n_recommended"), F.count("hit").alias("n_hits"))
    every = review.sparkSession.createDataFrame(
        [(m, pos) for m in ("similar", "popular") for pos in range(1, k + 1)], "method string, pos int")
    return every.join(counts, ["method", "pos"], "left").select(
        "method", "pos", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_recommended", "n_hits")])
