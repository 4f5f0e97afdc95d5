"""Checks of a dump batch against itself and against the stored catalog.

They answer the questions asked before an append: which products are new or
changed, which ASINs the batch describes twice, which similar ids point
nowhere, and what category tree the paths imply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import strip_ws
from shelfscope.operators.extract import is_category_line


def dump_catalog_diff(batch_products: DataFrame, product: DataFrame,
                      product_group: DataFrame) -> DataFrame:
    """Each batch winner as 'new', 'same' or 'changed' against the stored product."""
    groups = product_group.select("group_id", F.col("name").alias("s_group"))
    # Only stored products the batch names: the catalog is probed, not shuffled.
    named = product.join(batch_products.select("asin").distinct(), "asin", "left_semi")
    stored = named.join(groups, "group_id", "left").select(
        "asin", F.lit(True).alias("stored"), F.col("title").alias("s_title"),
        F.col("salesrank").alias("s_rank"), "s_group")
    b = batch_products.join(stored, "asin", "left")
    same = (F.col("title").eqNullSafe(F.col("s_title"))
            & F.col("salesrank").eqNullSafe(F.col("s_rank"))
            & F.col("group_name").eqNullSafe(F.col("s_group")))
    status = F.when(F.col("stored").isNull(), "new").when(same, "same").otherwise("changed")
    return b.select("asin", status.alias("status"))


def repeated_dump_products(staged_products: DataFrame) -> DataFrame:
    """ASINs with two or more records, the winning record, and distinct versions."""
    return staged_products.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(F.struct("file_name", "record_line")).alias("first"),
        F.count_distinct(F.struct("title", "salesrank", "group_name")).alias("n_versions"),
    ).filter(F.col("n_records") >= 2).select(
        "asin", "n_records", F.col("first.file_name").alias("first_file"),
        F.col("first.record_line").alias("first_line"), "n_versions")


def dangling_similar_ids(staged_similar: DataFrame, staged_products: DataFrame,
                         product: DataFrame) -> DataFrame:
    """(asin, similar_asin) pairs whose target is in neither the batch nor the catalog."""
    pairs = staged_similar.groupBy("asin", "similar_asin").agg(
        F.count(F.lit(1)).alias("n_mentions"))
    targets = pairs.select("similar_asin").distinct()
    stored = product.select(F.col("asin").alias("similar_asin")) \
        .join(targets, "similar_asin", "left_semi")
    known = staged_products.select(F.col("asin").alias("similar_asin")).unionByName(stored)
    return pairs.join(known, "similar_asin", "left_anti") \
        .select("asin", "similar_asin", "n_mentions")


def category_hierarchy(annotated: DataFrame) -> DataFrame:
    """Distinct (category, parent) pairs from category paths; roots have a NULL parent."""
    lines = annotated.filter(F.col("asin").isNotNull() & is_category_line(F.col("text")))
    tokens = F.filter(F.split(strip_ws(F.col("text")), r"\|"), lambda x: x != "")
    return lines.select(tokens.alias("t")) \
        .select("t", F.posexplode("t").alias("i", "category")) \
        .select("category",
                F.when(F.col("i") > 0, F.element_at("t", F.col("i"))).alias("parent")) \
        .distinct()
