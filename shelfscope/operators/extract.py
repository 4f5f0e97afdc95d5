"""Staging rows from dump lines, as the (lenient) loader reads them.

Each function takes the output of :func:`records.lenient_lines` (so one scan
serves them all when it is persisted) and returns flat staged rows keyed by
their source position. Nothing here shuffles except the record aggregate of
:func:`read_dump_records` / :func:`extract_products`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import lstrip_ws, parse_ymd, split_ws, strip_ws
from shelfscope.operators.records import lenient_records


# The loader's review pattern: a y-M-d date, the author (spelled "cutomer" by
# the dump format itself, or "customer"), then rating, votes and helpful
# counts. Matched anywhere in the line, in any letter case.
REVIEW_PATTERN = (r"(?i)(\d{4}-\d{1,2}-\d{1,2})\s+(?:cutomer|customer):\s*(\S+)"
                  r"\s+rating:\s*(\d+)\s+votes:\s*(\d+)\s+helpful:\s*(\d+)")


def read_dump_records(annotated: DataFrame) -> DataFrame:
    """One row per record (maximal run of non-blank lines), header runs included."""
    return lenient_records(annotated).select(
        "file_name", "first_line", "last_line", "n_lines", "asin", "closed")


def extract_products(annotated: DataFrame) -> DataFrame:
    """One staged product per closed record with an ASIN; repeats kept."""
    return (lenient_records(annotated)
            .filter(F.col("closed") & F.col("asin").isNotNull())
            .select("file_name", F.col("first_line").alias("record_line"),
                    "asin", "title", "salesrank", "group_name"))


def _after_asin() -> Column:
    return F.col("asin").isNotNull()


def _is_similar_line() -> Column:
    """A ``similar:`` line of a record whose ASIN isn't empty."""
    return F.col("text").startswith("  similar:") & (F.col("asin") != "")


def _similar_ids() -> Column:
    return F.slice(split_ws(F.col("text")), 3, 1 << 30)


def extract_similar(annotated: DataFrame) -> DataFrame:
    """One row per id listed on a ``similar:`` line; the declared count is ignored.

    Lines of a record whose latest ASIN is empty are skipped.
    """
    return annotated.filter(_is_similar_line()) \
        .select("file_name", "line_no", "asin", F.posexplode(_similar_ids()).alias("p", "similar_asin")) \
        .select("file_name", "line_no", (F.col("p") + 1).alias("pos"), "asin", "similar_asin")


def is_category_line(text: Column) -> Column:
    return lstrip_ws(text).startswith("|")


def _category_tokens() -> Column:
    return F.array_remove(F.split(strip_ws(F.col("text")), r"\|"), "")


def extract_categories(annotated: DataFrame) -> DataFrame:
    """One row per token of every category path line, ancestors included."""
    return annotated.filter(_after_asin() & is_category_line(F.col("text"))) \
        .select("file_name", "line_no", "asin", F.posexplode(_category_tokens()).alias("p", "category")) \
        .select("file_name", "line_no", (F.col("p") + 1).alias("pos"), "asin", "category")


def _in_review_position() -> Column:
    """Four-space indent, not a category line, after an ASIN."""
    return _after_asin() & F.col("text").startswith("    ") & ~is_category_line(F.col("text"))


def _review_fields() -> dict[str, Column]:
    """The parsed fields of a line; ``matched`` tells whether the review pattern occurs."""
    def grp(i):
        return F.regexp_extract(F.col("text"), REVIEW_PATTERN, i)

    return {"matched": F.col("text").rlike(REVIEW_PATTERN), "review_date": parse_ymd(grp(1)), "customer_id": grp(2),
            **{name: grp(i).try_cast("int") for i, name in ((3, "rating"), (4, "votes"), (5, "helpful"))}}


def review_candidates(annotated: DataFrame) -> DataFrame:
    """Lines in review position with their parsed fields."""
    return annotated.filter(_in_review_position()).select(
        "file_name", "line_no", "asin", "text", *[c.alias(name) for name, c in _review_fields().items()])


def _accepted(field) -> Column:
    """Whether the parsed fields make a review; ``field`` gives each by name."""
    return (field("matched") & field("review_date").isNotNull() & field("rating").isNotNull()
            & field("votes").isNotNull() & field("helpful").isNotNull())


def _rejection(field) -> Column:
    """Why a line in review position cannot become a stored review; NULL if it can."""
    return (F.when(~field("matched"), "no_match")
            .when(field("review_date").isNull(), "bad_date")
            .when(field("rating").isNull() | field("votes").isNull() | field("helpful").isNull(), "out_of_range")
            .when(~field("rating").between(1, 5), "bad_rating"))


def extract_reviews(annotated: DataFrame) -> DataFrame:
    """One typed review per accepted review line; ratings outside 1..5 are kept."""
    return review_candidates(annotated).filter(_accepted(F.col)).select("file_name", "line_no", "asin", "customer_id",
                               "review_date", "rating", "votes", "helpful")


def rejected_review_lines(annotated: DataFrame, with_text: bool = False) -> DataFrame:
    """Review-position lines that cannot become a stored review, with the first reason.

    Reasons in order: no_match, bad_date, out_of_range (a number exceeds int),
    bad_rating (outside 1..5).
    """
    cols = ["file_name", "line_no", "asin", "reason"] + (["text"] if with_text else [])
    return review_candidates(annotated).withColumn("reason", _rejection(F.col)) \
        .filter(F.col("reason").isNotNull()).select(*cols)


STAGED_PRODUCT = "file_name string, record_line long, asin string, title string, salesrank int, group_name string"
#: A staged row of any kind: ``record`` (a line that describes its product), ``similar``,
#: ``category``, ``review`` or ``rejected``. ``value`` is the id, the token or the reason.
STAGED_ROW = (
    "file_name string, line_no long, first_line long, file_last_line long, asin string, text string, pos int, value string, "
    "customer_id string, review_date date, rating int, votes int, helpful int, kind string")


def staged_rows(annotated: DataFrame) -> DataFrame:
    """All staged rows of all lines, as ``extract_similar`` and its like give them, in one pass."""
    text = F.col("text")
    describes = text.startswith("ASIN:") | text.startswith("  title:") | text.startswith("  salesrank:") \
        | text.startswith("  group:") | (F.col("line_no") == F.col("file_last_line"))  # the last tells open records
    parsed = F.when(_in_review_position(), F.struct(*[c.alias(name) for name, c in _review_fields().items()]))

    def of_review(name: str) -> Column:
        return F.col("r").getField(name)

    def row(kind: str, pos=None, value=None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(pos).cast("int").alias("pos"), F.lit(value).cast("string").alias("value"))

    none = F.array().cast("array<struct<kind:string,pos:int,value:string>>")
    rows = F.concat(
        F.when(describes, F.array(row("record"))).otherwise(none),
        F.when(_is_similar_line(), F.transform(_similar_ids(), lambda v, i: row("similar", i + 1, v))).otherwise(none),
        F.when(_after_asin() & is_category_line(text),
               F.transform(_category_tokens(), lambda v, i: row("category", i + 1, v))).otherwise(none),
        F.when(F.col("r").isNotNull() & _accepted(of_review), F.array(row("review"))).otherwise(none),
        F.when(F.col("r").isNotNull() & _rejection(of_review).isNotNull(),
               F.array(row("rejected", value=_rejection(of_review)))).otherwise(none))
    review = F.col("row.kind") == "review"
    return annotated.withColumn("r", parsed).withColumn("row", F.explode(rows)).select(
        "file_name", "line_no", "first_line", "file_last_line", "asin",
        F.when(F.col("row.kind").isin("record", "rejected"), text).alias("text"), "row.pos", "row.value",
        *[F.when(review, of_review(c)).alias(c) for c in ("customer_id", "review_date", "rating", "votes", "helpful")],
        "row.kind")
