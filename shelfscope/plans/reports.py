"""Reports over a stored catalog.

Per-product reports (best and worst reviews, better-selling similar items,
daily mean rating) filter on one ASIN; the filter reaches the Parquet scan,
and a default ASIN is chosen inside the same plan by a scalar subquery.
Catalog-wide reports aggregate before they join: reviews are reduced to one
row per product (with map-side partial aggregation) before meeting the product
or category tables, so a product holding a large share of all reviews costs
one row downstream. Per-group top-k uses ``row_number() <= k``, which Spark
turns into a partial WindowGroupLimit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from shelfscope.functions.numeric import (exact_mean_rounded, mean_of_ratios_rounded,
                                          usefulness)
from shelfscope.functions.skew import join_splitting_hot_keys

# --------------------------------------------------------------------------
# Default products
# --------------------------------------------------------------------------


def most_rows_asin(df: DataFrame) -> Column:
    """Scalar subquery: the asin with the most rows of ``df``, ties to the smallest."""
    top = df.groupBy("asin").agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), F.asc("asin")).limit(1).select("asin")
    return top.scalar()


def _target(df: DataFrame, asin: str | None) -> Column:
    return F.lit(asin) if asin is not None else most_rows_asin(df)


# --------------------------------------------------------------------------
# Per-product reports
# --------------------------------------------------------------------------

REVIEW_COLS = ["review_date", "customer_id", "rating", "votes", "helpful"]


def positive_order() -> list[Column]:
    return [F.desc_nulls_first("rating"), F.desc_nulls_first("helpful"),
            F.asc("review_date"), F.asc("customer_id"), F.asc_nulls_last("votes")]


def negative_order() -> list[Column]:
    return [F.asc_nulls_last("rating"), F.desc_nulls_first("helpful"),
            F.asc("review_date"), F.asc("customer_id"), F.asc_nulls_last("votes")]


def top_positive_reviews(review: DataFrame, asin: str | None = None, k: int = 5) -> DataFrame:
    """A product's k reviews with the highest rating, then most helpful votes."""
    return review.filter(F.col("asin") == _target(review, asin)) \
        .orderBy(*positive_order()).limit(k).select(*REVIEW_COLS)


def top_negative_reviews(review: DataFrame, asin: str | None = None, k: int = 5) -> DataFrame:
    """A product's k reviews with the lowest rating, then most helpful votes."""
    return review.filter(F.col("asin") == _target(review, asin)) \
        .orderBy(*negative_order()).limit(k).select(*REVIEW_COLS)


def better_selling_similar(product_similar: DataFrame, product: DataFrame,
                           asin: str | None = None, k: int = 10) -> DataFrame:
    """A product's similar items with a strictly lower sales rank, best first."""
    target = _target(product_similar, asin)
    own_rank = product.filter(F.col("asin") == target).select("salesrank")
    links = product_similar.filter(F.col("asin") == target).select("similar_asin")
    items = product.select(F.col("asin").alias("similar_asin"), "title", "salesrank")
    return links.join(items, "similar_asin") \
        .filter(F.col("salesrank") < own_rank.scalar()) \
        .orderBy("salesrank", "similar_asin").limit(k) \
        .select("similar_asin", "title", "salesrank")


def daily_avg_rating(review: DataFrame, asin: str | None = None) -> DataFrame:
    """A product's mean rating per review day, rounded to 2 places, in date order."""
    return review.filter(F.col("asin") == _target(review, asin)) \
        .groupBy("review_date") \
        .agg(exact_mean_rounded(F.sum("rating"), F.count("rating")).alias("avg_rating")) \
        .orderBy("review_date")


# --------------------------------------------------------------------------
# Whole-catalog versions of the per-product reports
# --------------------------------------------------------------------------


def _top_k_per_asin(review: DataFrame, order: list[Column], k: int) -> DataFrame:
    w = W.partitionBy("asin").orderBy(*order)
    return review.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k) \
        .select("asin", "pos", *REVIEW_COLS)


def top_positive_reviews_all(review: DataFrame, k: int = 5) -> DataFrame:
    return _top_k_per_asin(review, positive_order(), k)


def top_negative_reviews_all(review: DataFrame, k: int = 5) -> DataFrame:
    return _top_k_per_asin(review, negative_order(), k)


def better_selling_similar_all(product_similar: DataFrame, product: DataFrame,
                               k: int = 10) -> DataFrame:
    """For every source product, its similar items with a strictly lower rank."""
    src = product.select("asin", F.col("salesrank").alias("own_rank"))
    dst = product.select(F.col("asin").alias("similar_asin"), "title", "salesrank")
    # Many links point at a few popular products: split those targets off.
    links = product_similar.select("asin", "similar_asin").join(src, "asin")
    matched = join_splitting_hot_keys(links, dst, "similar_asin") \
        .filter(F.col("salesrank") < F.col("own_rank"))
    w = W.partitionBy("asin").orderBy("salesrank", "similar_asin")
    return matched.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k) \
        .select("asin", "pos", "similar_asin", "title", "salesrank")


def daily_avg_rating_all(review: DataFrame) -> DataFrame:
    """Mean rating per (asin, review_date), with the number of rows."""
    return review.groupBy("asin", "review_date").agg(
        exact_mean_rounded(F.sum("rating"), F.count("rating")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_reviews"))


# --------------------------------------------------------------------------
# Catalog-wide reports
# --------------------------------------------------------------------------


def usefulness_per_asin(review: DataFrame) -> DataFrame:
    """Per asin: review rows, sum and count of non-NULL usefulness values."""
    u = usefulness(F.col("helpful"), F.col("votes"))
    return review.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(u).alias("u_sum"),
        F.count(u).alias("u_cnt"))


def product_usefulness_all(review: DataFrame, product: DataFrame) -> DataFrame:
    """Mean review usefulness and review count for every reviewed product."""
    per = usefulness_per_asin(review)
    return per.join(product.select("asin", "title"), "asin").select(
        "asin", "title", "n_reviews",
        mean_of_ratios_rounded(F.col("u_sum"), F.col("u_cnt")).alias("avg_usefulness"))


def most_useful_products(review: DataFrame, product: DataFrame, k: int = 10) -> DataFrame:
    """The k products whose reviews are, on average, found most useful."""
    return product_usefulness_all(review, product) \
        .orderBy(F.desc_nulls_first("avg_usefulness"), F.asc("asin")).limit(k) \
        .select("asin", "title", "avg_usefulness")


def category_usefulness_all(review: DataFrame, product_category: DataFrame,
                            category: DataFrame) -> DataFrame:
    """Mean review usefulness per category over the reviews of its linked products.

    Weighted by review, not by product: per-asin sums and counts are carried
    through the (possibly repeated) link rows and added up per category.
    """
    per = usefulness_per_asin(review)
    links = product_category.select("asin", "category_id") \
        .join(category.select("category_id", F.col("name").alias("category")), "category_id")
    return per.join(links, "asin").groupBy("category").agg(
        F.sum("n_reviews").alias("n_rows"),
        mean_of_ratios_rounded(F.sum("u_sum"), F.sum("u_cnt")).alias("avg_usefulness"))


def most_useful_categories(review: DataFrame, product_category: DataFrame,
                           category: DataFrame, k: int = 5) -> DataFrame:
    """The k categories whose products' reviews are, on average, most useful."""
    return category_usefulness_all(review, product_category, category) \
        .orderBy(F.desc_nulls_first("avg_usefulness"), F.asc("category")).limit(k) \
        .select("category", "avg_usefulness")


def products_with_group(product: DataFrame, product_group: DataFrame) -> DataFrame:
    """asin, title, salesrank and group name; products of a missing group drop."""
    groups = product_group.select("group_id", F.col("name").alias("group_name"))
    return product.join(groups, "group_id").select("asin", "title", "salesrank", "group_name")


def top_sellers_by_group(product: DataFrame, product_group: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the best positive sales rank in each group."""
    ranked = products_with_group(product, product_group).filter(F.col("salesrank") > 0)
    w = W.partitionBy("group_name").orderBy("salesrank", "asin")
    return ranked.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k) \
        .select("group_name", "asin", "title", "salesrank") \
        .orderBy("group_name", "salesrank", "asin")


def group_reviewer_counts(review: DataFrame, product: DataFrame,
                          product_group: DataFrame) -> DataFrame:
    """Review rows and distinct products per (group name, customer_id)."""
    per_pair = review.groupBy("asin", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    groups = products_with_group(product, product_group).select("asin", "group_name")
    return join_splitting_hot_keys(per_pair, groups, "asin") \
        .groupBy("group_name", "customer_id").agg(
        F.sum("n").alias("num_reviews"), F.count(F.lit(1)).alias("n_products"))


def top_reviewers_by_group(review: DataFrame, product: DataFrame, product_group: DataFrame,
                           k: int = 10) -> DataFrame:
    """The k customers with the most reviews in each product group.

    Reviews meet the (asin, group) mapping directly (a product holding many
    reviews is joined by broadcast) and are counted once per (group, customer).
    """
    groups = products_with_group(product, product_group).select("asin", "group_name")
    counts = join_splitting_hot_keys(review.select("asin", "customer_id"), groups, "asin") \
        .groupBy("group_name", "customer_id").agg(F.count(F.lit(1)).alias("num_reviews"))
    return top_reviewers_from_counts(counts, k)


def top_reviewers_from_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    w = W.partitionBy("group_name").orderBy(F.desc("num_reviews"), F.asc("customer_id"))
    return counts.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k) \
        .select("group_name", "customer_id", "num_reviews") \
        .orderBy("group_name", F.desc("num_reviews"), "customer_id")


# --------------------------------------------------------------------------
# Dashboards
# --------------------------------------------------------------------------


def catalog_report(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four catalog-wide reports, as lazy DataFrames."""
    t = tables
    return {
        "top_sellers_by_group": top_sellers_by_group(t["product"], t["product_group"]),
        "most_useful_products": most_useful_products(t["review"], t["product"]),
        "most_useful_categories": most_useful_categories(
            t["review"], t["product_category"], t["category"]),
        "top_reviewers_by_group": top_reviewers_by_group(
            t["review"], t["product"], t["product_group"]),
    }


def product_report(tables: dict[str, DataFrame], asin: str | None = None,
                   near: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The four reports for one product, followed by the catalog-wide reports.

    ``near`` may give the same tables without files that cannot hold the product.
    """
    own = near or tables
    out = {
        "top_positive_reviews": top_positive_reviews(own["review"], asin),
        "top_negative_reviews": top_negative_reviews(own["review"], asin),
        "better_selling_similar": better_selling_similar(own["product_similar"], tables["product"], asin),
        "daily_avg_rating": daily_avg_rating(own["review"], asin),
    }
    out.update(catalog_report(tables))
    return out


def as_report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack named reports into one DataFrame: the report name and each row as JSON."""
    out = None
    for name, df in reports.items():
        rows = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


# --------------------------------------------------------------------------
# Rating distribution and activity over time
# --------------------------------------------------------------------------


def group_rating_histogram(review: DataFrame, product: DataFrame,
                           product_group: DataFrame) -> DataFrame:
    """Reviews per product group and star rating (NULL and out-of-range ratings kept as they are)."""
    groups = products_with_group(product, product_group).select("asin", "group_name")
    per_asin = review.groupBy("asin", "rating").agg(F.count(F.lit(1)).alias("n"))
    return per_asin.join(groups, "asin").groupBy("group_name", "rating") \
        .agg(F.sum("n").alias("n_reviews"))


def monthly_group_activity(review: DataFrame, product: DataFrame,
                           product_group: DataFrame) -> DataFrame:
    """Per group and calendar month: reviews, distinct reviewers, mean rating and usefulness.

    Counted in two steps, per (group, month, customer) and then per (group,
    month), so the distinct count is exact and each step is reduced map-side.
    """
    groups = products_with_group(product, product_group).select("asin", "group_name")
    u = usefulness(F.col("helpful"), F.col("votes"))
    rows = review.select("asin", "customer_id", "rating", u.alias("u"),
                         F.trunc("review_date", "month").alias("month"))
    per_customer = join_splitting_hot_keys(rows, groups, "asin") \
        .groupBy("group_name", "month", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("r_sum"),
        F.count("rating").alias("r_cnt"), F.sum("u").alias("u_sum"), F.count("u").alias("u_cnt"))
    return per_customer.groupBy("group_name", "month").agg(
        F.sum("n").alias("n_reviews"),
        F.count("customer_id").alias("n_customers"),
        exact_mean_rounded(F.sum("r_sum"), F.sum("r_cnt")).alias("avg_rating"),
        mean_of_ratios_rounded(F.sum("u_sum"), F.sum("u_cnt")).alias("avg_usefulness"))
