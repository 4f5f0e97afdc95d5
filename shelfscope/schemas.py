"""Fixed schemas of the dump-line table and the seven stored catalog tables."""

from __future__ import annotations

from pyspark.sql import types as T

DUMP_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PRODUCT_GROUP = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

PRODUCT = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("salesrank", T.IntegerType()),
    T.StructField("group_id", T.LongType()),
])

REVIEWER = T.StructType([
    T.StructField("customer_id", T.StringType()),
])

CATEGORY = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

PRODUCT_CATEGORY = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("category_id", T.LongType()),
])

PRODUCT_SIMILAR = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("similar_asin", T.StringType()),
])

REVIEW = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("helpful", T.IntegerType()),
])

# Catalog tables in the order they must be written: parents before children.
CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "product_group": PRODUCT_GROUP,
    "category": CATEGORY,
    "reviewer": REVIEWER,
    "product": PRODUCT,
    "product_category": PRODUCT_CATEGORY,
    "product_similar": PRODUCT_SIMILAR,
    "review": REVIEW,
}

CATALOG_TABLES = tuple(CATALOG_SCHEMAS)

# Primary keys, used for de-duplication on append and by the constraint checks.
CATALOG_KEYS: dict[str, tuple[str, ...]] = {
    "product_group": ("group_id",),
    "category": ("category_id",),
    "reviewer": ("customer_id",),
    "product": ("asin",),
    "product_category": ("asin", "category_id"),
    "product_similar": ("asin", "similar_asin"),
    "review": ("asin", "customer_id", "review_date"),
}
