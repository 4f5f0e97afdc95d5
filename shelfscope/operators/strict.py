"""Strict-dialect extraction: nested product records and the flat six-table layout.

Strict records start at ``Id:`` lines (see :mod:`shelfscope.operators.records`).
Field lines must match exact patterns; similar ids are cut to the declared
count; category paths keep their order as (name, id) pairs; reviews count only
inside a ``reviews:`` section and in the exact ``cutomer:`` form.

Child rows learn their record's ASIN through
:func:`records.attach_record_asin`, which never routes a whole record to one
task. Numbering that runs across a record (similar position, path number) uses
a window over the few similar or path lines of that record only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from shelfscope.functions.ids import sequential_ids
from shelfscope.functions.text import parse_ymd, split_ws
from shelfscope.operators.records import attach_record_asin, strict_lines, strict_records

SIMILAR = r"(?s)^\s{2}similar:\s+(\d+)\s+(.*)"
PATH_LINE = r"^\s{3}\|"
TOKEN = r"(?s)^(.*?)\[(\d+)\]"
REVIEW = (r"^\s{4}(\d{4}-\d{1,2}-\d{1,2})\s+cutomer:\s+(\S+)\s+rating:\s+(\d)"
          r"\s+votes:\s+(\d+)\s+helpful:\s+(\d+)")


class StrictDump:
    """Strict lines and records of one dump batch (lazy; persist to reuse)."""

    def __init__(self, dump: DataFrame):
        self.lines = strict_lines(dump)
        self.records = strict_records(self.lines)

    def persist(self) -> "StrictDump":
        """Keep the cut lines (and records built on them) for several outputs."""
        self.lines = self.lines.persist(StorageLevel.MEMORY_AND_DISK)
        self.records = strict_records(self.lines)
        return self

    def unpersist(self) -> None:
        self.lines.unpersist()

    def with_asin(self, children: DataFrame) -> DataFrame:
        return attach_record_asin(children, self.lines, self.records)


def extract_similar_capped(sd: StrictDump) -> DataFrame:
    """Similar ids cut to each line's declared count, numbered across the record."""
    line = F.col("line")
    count = F.regexp_extract(line, SIMILAR, 1).try_cast("bigint")
    ids = split_ws(F.regexp_extract(line, SIMILAR, 2))
    n = F.least(F.coalesce(count, F.size(ids)), F.size(ids)).cast("int")
    rows = sd.lines.filter(line.rlike(SIMILAR)) \
        .select("file_name", "record_line", "line_no",
                F.posexplode(F.slice(ids, 1, n)).alias("p", "similar_asin"))
    w = W.partitionBy("file_name", "record_line").orderBy("line_no", "p")
    return sd.with_asin(rows).select(
        "file_name", "record_line", F.row_number().over(w).cast("int").alias("pos"),
        "asin", "similar_asin")


def _kept_paths(sd: StrictDump) -> DataFrame:
    """Path lines with their parsed (name, id) pieces; paths with no piece dropped."""
    line = F.col("line")
    pieces = F.filter(F.split(F.substring(line, 5, 1 << 30), r"\|"), lambda x: x != "")
    parsed = F.transform(pieces, lambda x: F.struct(
        x.rlike(TOKEN).alias("ok"),
        F.regexp_extract(x, TOKEN, 1).alias("name"),
        F.regexp_extract(x, TOKEN, 2).try_cast("int").alias("id")))
    kept = F.transform(F.filter(parsed, lambda s: s["ok"]),
                       lambda s: F.struct(s["name"].alias("name"), s["id"].alias("id")))
    paths = sd.lines.filter(line.rlike(PATH_LINE)) \
        .select("file_name", "record_line", "line_no", kept.alias("path")) \
        .filter(F.size("path") > 0)
    w = W.partitionBy("file_name", "record_line").orderBy("line_no")
    return sd.with_asin(paths).withColumn("path_no", F.row_number().over(w).cast("int"))


def extract_category_paths(sd: StrictDump) -> DataFrame:
    """One row per (record, path, depth) with the piece's name and bracketed id."""
    return _kept_paths(sd).select(
        "file_name", "record_line", "asin", "path_no",
        F.posexplode("path").alias("d", "piece")) \
        .select("file_name", "record_line", "asin", "path_no",
                (F.col("d") + 1).cast("int").alias("depth"),
                F.col("piece.name").alias("name"), F.col("piece.id").alias("category_id"))


def extract_reviews_strict(sd: StrictDump) -> DataFrame:
    """Exact-form review lines inside a record's reviews section."""
    line = F.col("line")

    def grp(i):
        return F.regexp_extract(line, REVIEW, i)

    rows = sd.lines.filter(F.col("in_reviews") & line.rlike(REVIEW)).select(
        "file_name", "record_line", "line_no",
        grp(2).alias("customer_id"), parse_ymd(grp(1)).alias("review_date"),
        grp(3).try_cast("int").alias("rating"), grp(4).try_cast("int").alias("votes"),
        grp(5).try_cast("int").alias("helpful"))
    rows = rows.filter(F.col("review_date").isNotNull() & F.col("votes").isNotNull()
                       & F.col("helpful").isNotNull())
    return sd.with_asin(rows).select("file_name", "line_no", "record_line", "asin", "customer_id",
                                     "review_date", "rating", "votes", "helpful")


def extract_nested(sd: StrictDump) -> DataFrame:
    """One nested row per strict record with an ASIN: scalars plus three lists."""
    key = ["file_name", "record_line"]
    similars = extract_similar_capped(sd).groupBy(*key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "similar_asin"))),
                    lambda s: s["similar_asin"]).alias("similars"))
    paths = _kept_paths(sd).groupBy(*key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("path_no", "path"))),
                    lambda s: s["path"]).alias("category_paths"))
    reviews = extract_reviews_strict(sd).groupBy(*key).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(
                "line_no", "review_date", "customer_id", "rating", "votes", "helpful"))),
            lambda s: F.struct(s["review_date"].alias("review_date"),
                               s["customer_id"].alias("customer_id"),
                               s["rating"].alias("rating"), s["votes"].alias("votes"),
                               s["helpful"].alias("helpful"))).alias("reviews"))
    recs = sd.records.filter(F.col("asin").isNotNull())
    out = recs.join(similars, key, "left").join(paths, key, "left").join(reviews, key, "left")
    empty = {
        "similars": "array<string>",
        "category_paths": "array<array<struct<name:string,id:int>>>",
        "reviews": ("array<struct<review_date:date,customer_id:string,rating:int,"
                    "votes:int,helpful:int>>"),
    }
    return out.select(
        "file_name", "record_line", "asin", "title", "group_name", "salesrank",
        *[F.coalesce(F.col(c), F.array().cast(t)).alias(c) for c, t in empty.items()])


# --------------------------------------------------------------------------
# Flat layout
# --------------------------------------------------------------------------


def flat_layout(sd: StrictDump) -> dict[str, DataFrame]:
    """The six flat tables: products, product_similar, categories,
    product_categories, customers and reviews (with generated review ids)."""
    first = sd.records.filter(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.min(F.struct("file_name", "record_line", "product_id", "title", "group_name",
                       "salesrank")).alias("w"))
    products = first.select("asin", F.col("w.product_id").alias("product_id"),
                            F.col("w.title").alias("title"),
                            F.col("w.group_name").alias("group_name"),
                            F.col("w.salesrank").alias("salesrank"))

    similar = extract_similar_capped(sd).select("asin", "similar_asin").distinct()

    paths = _kept_paths(sd)
    prefixes = paths.select(
        "asin", F.posexplode("path").alias("d", "piece"), "path")
    with_path = prefixes.select(
        "asin", F.col("piece.id").alias("category_id"),
        F.array_join(F.transform(F.slice("path", 1, F.col("d") + 1), lambda s: s["name"]),
                     "|").alias("path"))
    categories = with_path.groupBy("category_id").agg(F.min("path").alias("path"))
    product_categories = with_path.select("asin", "category_id").distinct()

    reviews = extract_reviews_strict(sd)
    customers = reviews.select("customer_id").distinct()
    files = sequential_ids(reviews.select("file_name").distinct(), "file_name", "file_no")
    review_rows = reviews.join(files, "file_name").select(
        (F.shiftleft(F.col("file_no"), 40) + F.col("line_no")).alias("review_id"),
        "asin", "customer_id", "review_date", "rating", "votes", "helpful")
    return {
        "products": products,
        "product_similar": similar,
        "categories": categories,
        "product_categories": product_categories,
        "customers": customers,
        "reviews": review_rows,
    }


def flat_layout_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the flat products table that break its declared widths."""
    p = tables["products"]
    rules = {"title_over_100": F.length("title") > 100, "asin_not_10": F.length("asin") != 10}
    out = None
    for rule, bad in rules.items():
        part = p.agg(F.count_if(bad).alias("n_rows")).select(F.lit(rule).alias("rule"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out
