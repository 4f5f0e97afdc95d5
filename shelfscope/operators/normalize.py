"""Normalising staged dump rows into catalog tables.

Inputs are the staged DataFrames of :mod:`shelfscope.operators.extract`.
"First record wins" rules are written as ``min(struct(source position, ...))``
aggregates: they get map-side partial aggregation, so a key repeated in every
file never gathers its raw rows in one task, and the winner does not depend
on shuffle order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.ids import sequential_ids
from shelfscope.functions.skew import join_splitting_hot_keys

UNKNOWN_GROUP = "Unknown"


def _max_id(existing: DataFrame | None, id_col: str):
    if existing is None:
        return F.lit(0).cast("bigint")
    return F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0)).cast("bigint")


def build_groups(staged_products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct non-NULL group names of all staged products, plus ``Unknown``.

    With ``existing`` (a stored product_group table) only names not yet stored
    are returned, numbered above the stored maximum id.
    """
    spark = staged_products.sparkSession
    names = staged_products.select(F.col("group_name").alias("name")) \
        .filter(F.col("name").isNotNull()) \
        .unionByName(spark.createDataFrame([(UNKNOWN_GROUP,)], "name string")) \
        .distinct()
    if existing is not None:
        names = names.join(existing.select("name"), "name", "left_anti")
    return sequential_ids(names, "name", "group_id", _max_id(existing, "group_id")) \
        .select("group_id", "name")


def build_products(staged_products: DataFrame) -> DataFrame:
    """One product per distinct ASIN; the first record in source order wins.

    group_name is the winner's group, ``Unknown`` when it has none.
    """
    first = staged_products.groupBy("asin").agg(
        F.min(F.struct("file_name", "record_line", "title", "salesrank", "group_name"))
        .alias("w"))
    return first.select(
        "asin", F.col("w.title").alias("title"), F.col("w.salesrank").alias("salesrank"),
        F.coalesce(F.col("w.group_name"), F.lit(UNKNOWN_GROUP)).alias("group_name"))


def build_customers(staged_reviews: DataFrame) -> DataFrame:
    """Distinct authors of parsed reviews (also of reviews rejected later)."""
    return staged_reviews.select("customer_id").distinct()


def build_categories(staged_categories: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct category tokens with generated ids (new tokens only with ``existing``)."""
    names = staged_categories.select(F.col("category").alias("name")).distinct()
    if existing is not None:
        names = names.join(existing.select("name"), "name", "left_anti")
    return sequential_ids(names, "name", "category_id", _max_id(existing, "category_id")) \
        .select("category_id", "name")


def build_product_categories(staged_categories: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (asin, category) links whose asin is a product (names stand in for ids)."""
    pairs = staged_categories.select("asin", "category").distinct()
    return pairs.join(products.select("asin").distinct(), "asin", "left_semi")


def build_similar_edges(staged_similar: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Distinct directed links whose two ends are both products of this batch."""
    pairs = staged_similar.select("asin", "similar_asin").distinct()
    return _both_ends_known(pairs, staged_products).select("asin", "similar_asin")


def build_reviews(staged_reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Valid reviews, the first in source order per (asin, customer_id, review_date).

    A rating outside 1..5 rejects the row before de-duplication, so it never
    blocks a later valid review; reviews of unknown products are rejected.
    """
    valid = staged_reviews.filter(F.col("rating").between(1, 5))
    first = valid.groupBy("asin", "customer_id", "review_date").agg(
        F.min(F.struct("file_name", "line_no", "rating", "votes", "helpful")).alias("w"))
    return join_splitting_hot_keys(first, products.select("asin").distinct(), "asin",
                                   "left_semi").select(
        "asin", "customer_id", "review_date",
        F.col("w.rating").alias("rating"), F.col("w.votes").alias("votes"),
        F.col("w.helpful").alias("helpful"))


def load_summary(products: DataFrame, similar: DataFrame, categories: DataFrame,
                 reviews: DataFrame) -> DataFrame:
    """Staged row counts per entity, before de-duplication (customers distinct)."""
    kept = build_similar_edges_rows(similar, products)

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows"))

    parts = {
        "products": rows(products),
        "similar_pairs": rows(similar),
        "similar_pairs_kept": rows(kept),
        "category_pairs": rows(categories),
        "customers": reviews.agg(F.count_distinct("customer_id").alias("n_rows")),
        "reviews": rows(reviews),
    }
    out = None
    for entity, counted in parts.items():
        part = counted.select(F.lit(entity).alias("entity"), F.col("n_rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def build_similar_edges_rows(staged_similar: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Staged similar rows (repeats kept) whose two ends are products of the batch."""
    return _both_ends_known(staged_similar, staged_products)


def _both_ends_known(links: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Links whose source and target are both batch products; popular targets
    (many links point at few products) are split off and matched by broadcast."""
    asins = staged_products.select("asin").distinct()
    known_source = links.join(asins, "asin", "left_semi")
    return join_splitting_hot_keys(known_source, asins.withColumnRenamed("asin", "similar_asin"),
                                   "similar_asin", "left_semi")
