"""Writing a stored catalog as dump text, which the loader reads back.

Every product becomes one record. What the text cannot hold, such as a review
without votes, is set aside with a reason. Rows are shuffled once, to the file that
holds their product, and sorted there; a line has the number it has in the written
file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.skew import join_splitting_hot_keys
from shelfscope.functions.text import strip_ws
from shelfscope.session import new_work_dir
from shelfscope.sources.dump import read_dump_text

#: Order of the lines of a record.
_ID, _ASIN, _TITLE, _GROUP, _RANK, _SIMILAR, _CATEGORIES, _REVIEWS, _REVIEW, _END = range(10)
#: About how many lines a file gets when the number of files is left open.
_FILE_LINES = 1_000_000


def _one_line(text: Column) -> Column:
    """Whether a value reads back from the end of a line as it is."""
    return ~text.contains("\n") & (text == strip_ws(text))


def _one_word(text: Column) -> Column:
    return (text != "") & ~text.rlike(r"(?U)\s")


def _checked(tables, work: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows to write, with a ``reason`` where they can't be written, and the reviews written per asin.

    Only the asins that no product has are kept under ``work`` and looked up: they are few,
    so reviews need no shuffle for it.
    """
    groups = tables["product_group"].select("group_id", F.col("name").alias("group_name"))
    product = tables["product"].join(groups, "group_id", "left").withColumn(
        "reason", F.when(~_one_line(F.col("asin")), "asin"))
    digits = [F.col(c).isNull() | (F.col(c) < 0) for c in ("rating", "votes", "helpful")]
    review_reason = F.when(~_one_word(F.col("customer_id")), "customer_id").when(
        digits[0] | digits[1] | digits[2], "number").when(~F.year("review_date").between(1, 9999), "review_date")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{work}/{name}")

    good = review_reason.isNull()
    reviewed = stored(tables["review"].groupBy("asin").agg(
        F.count_if(good).alias("n"), F.avg(F.when(good, F.col("rating"))).alias("mean")), "reviewed")
    named = reviewed.select("asin").unionByName(tables["product_similar"].select("asin")) \
        .unionByName(tables["product_category"].select("asin")).distinct()
    unknown = stored(named.join(product.filter("reason is null").select("asin"), "asin", "left_anti")
                     .withColumn("unknown", F.lit(True)), "unknown")

    def child(rows: DataFrame, reason: Column) -> DataFrame:
        return join_splitting_hot_keys(rows, unknown, "asin", "left").withColumn(
            "reason", F.when(F.col("unknown") | F.col("asin").isNull(), "no_product").otherwise(reason)).drop("unknown")

    names = tables["category"].select("category_id", F.col("name").alias("category"))
    return {
        "product": product,
        "product_similar": child(tables["product_similar"], F.when(
            (F.col("asin") == "") | ~_one_word(F.col("similar_asin")), "similar_asin")).distinct(),
        # By asin, as the lines are grouped later.
        "product_category": child(tables["product_category"].join(names, "category_id", "left"), F.when(
            F.col("category").isNull(), "no_category").when(
                (F.col("category") == "") | F.col("category").rlike("[|\n]"), "category")).repartition("asin").distinct(),
        "review": child(tables["review"], review_reason),
    }, reviewed.join(unknown, "asin", "left_anti").filter("n > 0")


def export_dump(tables, folder: str, files: int | None = None) -> DataFrame:
    """Write the products of a catalog, with all that belongs to them, as ``files`` dump files under ``folder``.

    Without a number there are 16, or as many as keep them at about a million lines.

    Returns their lines (``file_name``, ``line_no``, ``line``). What would read back
    otherwise is left out and kept as JSON with a ``reason`` in ``<folder>/aside.parquet``:
    a title or group name alone, else the whole row.
    """
    spark = tables["product"].sparkSession
    rows, reviewed = _checked(tables, new_work_dir(spark, "export"))
    aside = None
    for name, checked in rows.items():
        parts = [checked.filter("reason is not null")]
        if name == "product":
            parts += [checked.filter(F.col("reason").isNull() & ~_one_line(F.col(c))).select("asin", c, F.lit(c).alias("reason"))
                      for c in ("title", "group_name")]
        for part in parts:
            kept = part.select(F.lit(name).alias("table_name"), "reason",
                               F.to_json(F.struct(*[c for c in part.columns if c != "reason"])).alias("row"))
            aside = kept if aside is None else aside.unionByName(kept)
    aside.write.parquet(f"{folder}/aside.parquet")

    good = {name: checked.filter("reason is null") for name, checked in rows.items()}
    product, review = good["product"], good["review"]

    review_values = ("review_date", "rating", "votes", "helpful")

    def lines(of: DataFrame, part: int, text: Column, when: Column | None = None) -> DataFrame:
        of = of if when is None else of.filter(when)
        return of.select("asin", F.lit(part).alias("part"), text.alias("text"))

    names = [lines(product, part, F.concat(F.lit(label), F.col(c)), F.col(c).isNotNull() & _one_line(F.col(c)))
             for part, label, c in ((_TITLE, "  title: ", "title"), (_GROUP, "  group: ", "group_name"))]
    # The closing bar keeps white space at the end of a name.
    categories = good["product_category"].groupBy("asin").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_set(F.concat(F.lit("   |"), "category", F.lit("|")))).alias("paths"))
    every = [
        lines(product, _ID, F.format_string("Id:   %d", F.pmod(F.xxhash64("asin"), F.lit(10 ** 9)))),
        lines(product, _ASIN, F.concat(F.lit("ASIN: "), "asin")), *names,
        lines(product, _RANK, F.format_string("  salesrank: %d", "salesrank"), F.col("salesrank").isNotNull()),
        lines(good["product_similar"], _SIMILAR, F.concat(F.lit("  similar: 1  "), "similar_asin")),
        lines(categories, _CATEGORIES, F.concat(F.format_string("  categories: %d\n", "n"), F.array_join("paths", "\n"))),
        lines(reviewed, _REVIEWS, F.format_string("  reviews: total: %d  downloaded: %d  avg rating: %.1f", "n", "n", "mean")),
        lines(product, _END, F.lit("")),
    ]
    # Reviews travel as values, which take less room than their lines.
    rows_to_write = review.select("asin", F.lit(_REVIEW).alias("part"), F.col("customer_id").alias("text"), *review_values)
    for part in every:
        rows_to_write = rows_to_write.unionByName(part, allowMissingColumns=True)
    date = F.format_string("%04d-%d-%d", F.year("review_date"), F.month("review_date"), F.day("review_date"))
    line = F.when(F.col("part") == _REVIEW, F.format_string(
        "    %s  cutomer: %s  rating: %d  votes: %3d  helpful: %3d", date, "text", "rating", "votes", "helpful")).otherwise(F.col("text"))
    files = files or max(16, sum(tables[t].count() for t in ("product_category", "review")) // _FILE_LINES)
    file = F.pmod(F.xxhash64("asin"), F.lit(files)).cast("int")
    rows_to_write.repartitionById(files, file) \
        .select(F.format_string("export-%05d.txt", file).alias("file_name"), "asin", "part", line.alias("line")) \
        .sortWithinPartitions("file_name", "asin", "part", "line") \
        .select("file_name", "line").write.partitionBy("file_name").text(f"{folder}/dump")
    return read_dump_text(spark, f"{folder}/dump")
