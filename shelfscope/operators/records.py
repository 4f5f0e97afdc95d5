"""Cutting dump lines into product records, in the two dump dialects.

*Lenient* (what the loader uses): a record is a maximal run of non-blank lines
of one file; trailing white space is dropped from every line first. A run that
reaches the end of its file without a blank line after it is "open".

*Strict*: every line starting with ``Id:`` opens a record that runs to the next
such line or to the end of the file; lines keep a trailing ``\\r``, and lines
before the first ``Id:`` of a file belong to no record.

Both are computed with :func:`shelfscope.operators.scan.latest_marks`, so the
lines are shuffled once and no window ever spans a whole file or record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import (after_first, between_labels, int_or_null,
                                       rstrip_ws, strip_ws)
from shelfscope.operators.scan import DEFAULT_BLOCK_LINES, latest_marks

# --------------------------------------------------------------------------
# Lenient dialect
# --------------------------------------------------------------------------



def _asin_value(text: Column) -> Column:
    return strip_ws(after_first(text, "ASIN:"))


def lenient_lines(dump: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Non-blank dump lines with their record and the record's ASIN so far.

    Columns: file_name, line_no, text (trailing white space removed),
    first_line (the record's first line), asin (value of the latest ``ASIN:``
    line of the record at or before this line; NULL if none yet),
    file_last_line.
    """
    lines = dump.select("file_name", "line_no", rstrip_ws(F.col("line")).alias("text"))
    blank = F.col("text") == ""
    marks = {
        "last_blank": F.when(blank, F.col("line_no")),
        "last_asin": F.when(F.col("text").startswith("ASIN:"),
                            F.struct(F.col("line_no").alias("line_no"),
                                     _asin_value(F.col("text")).alias("asin"))),
    }
    scanned = latest_marks(lines, marks, block_lines)
    start = F.coalesce(F.col("last_blank"), F.lit(0))
    return scanned.filter(~blank).select(
        "file_name", "line_no", "text",
        (start + 1).alias("first_line"),
        F.when(F.col("last_asin.line_no") > start, F.col("last_asin.asin")).alias("asin"),
        "file_last_line")


def _last_of(cond: Column, value: Column) -> Column:
    """Value on the last line of the group where ``cond`` holds (may be NULL)."""
    return F.max(F.when(cond, F.struct(F.col("line_no").alias("k"), value.alias("v")))) \
        .getField("v")


def lenient_records(annotated: DataFrame) -> DataFrame:
    """One row per lenient record with its span and scalar product fields.

    Aggregated per (file, first_line) with map-side partial aggregation, so a
    record of any size reduces to one row per input partition before the
    shuffle. Fields given twice take their last line, wherever the ASIN is.
    """
    t = F.col("text")
    recs = annotated.groupBy("file_name", "first_line").agg(
        F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.max("file_last_line").alias("file_last_line"),
        _last_of(t.startswith("ASIN:"), _asin_value(t)).alias("asin"),
        _last_of(t.startswith("  title:"), strip_ws(between_labels(t, "title:"))).alias("title"),
        _last_of(t.startswith("  salesrank:"),
                 int_or_null(strip_ws(after_first(t, "salesrank:")))).alias("salesrank"),
        _last_of(t.startswith("  group:"), strip_ws(after_first(t, "group:"))).alias("group_name"),
    )
    return recs.withColumn("closed", F.col("last_line") < F.col("file_last_line")) \
        .drop("file_last_line")


# --------------------------------------------------------------------------
# Strict dialect
# --------------------------------------------------------------------------

STRICT_ASIN = r"^ASIN:\s+(\S+)"
STRICT_REVIEW_HEADER = r"^\s{2}reviews:"
STRICT_CATEGORIES_HEADER = r"^\s{2}categories:\s+\d"


def strict_lines(dump: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Dump lines that belong to a strict record, with review-section state.

    Columns: file_name, line_no, line (as stored), record_line (line number of
    the record's ``Id:`` line), in_reviews (true when the line lies in a
    ``reviews:`` section of its record not yet closed by ``categories: N``).
    """
    lines = dump.select("file_name", "line_no", "line")
    marks = {
        "record_line": F.when(F.col("line").startswith("Id:"), F.col("line_no")),
        "last_reviews": F.when(F.col("line").rlike(STRICT_REVIEW_HEADER), F.col("line_no")),
        "last_categories": F.when(F.col("line").rlike(STRICT_CATEGORIES_HEADER), F.col("line_no")),
    }
    scanned = latest_marks(lines, marks, block_lines)
    rec = F.col("record_line")
    rev = F.col("last_reviews")
    cat = F.col("last_categories")
    in_reviews = (rev >= rec) & (cat.isNull() | (cat < rev) | (cat < rec))
    return scanned.filter(rec.isNotNull()).select(
        "file_name", "line_no", "line", "record_line",
        F.coalesce(in_reviews, F.lit(False)).alias("in_reviews"))


def strict_records(lines: DataFrame) -> DataFrame:
    """One row per strict record: its Id number and scalar fields.

    asin is the token of the record's last ``ASIN:`` line (NULL if none);
    title, group_name and salesrank follow the strict field patterns, each
    from the last matching line.
    """
    line = F.col("line")
    rank_text = F.regexp_extract(line, r"^\s{2}salesrank:\s+(\d+|NA)", 1)
    return lines.groupBy("file_name", "record_line").agg(
        F.max(F.when(F.col("line_no") == F.col("record_line"),
                     F.regexp_extract(line, r"^Id:\s*(\d+)", 1).try_cast("bigint")))
        .alias("product_id"),
        _last_of(line.rlike(STRICT_ASIN), F.regexp_extract(line, STRICT_ASIN, 1)).alias("asin"),
        _last_of(line.rlike(r"^\s{2}title:\s"),
                 strip_ws(F.regexp_extract(line, r"(?s)^\s{2}title:\s+(.*)", 1))).alias("title"),
        _last_of(line.rlike(r"(?U)^\s{2}group:\s+\w"),
                 F.regexp_extract(line, r"(?U)^\s{2}group:\s+(\w+)", 1)).alias("group_name"),
        _last_of(line.rlike(r"^\s{2}salesrank:\s+(\d|NA)"),
                 F.when(rank_text != "NA", rank_text.try_cast("int"))).alias("salesrank"),
    )


def attach_record_asin(children: DataFrame, lines: DataFrame, records: DataFrame,
                       block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Give child lines of strict records their record's ASIN; drop records without one.

    A direct join on (file, record_line) would send every line of a huge record
    to one task. Instead the record value is first spread over the record's
    pieces -- one row per (file, block, record) -- and child lines join on
    (file, block, record_line), whose groups hold at most ``block_lines`` lines.
    """
    blk = F.expr(f"line_no div {int(block_lines)}")
    pieces = lines.select("file_name", "record_line", blk.alias("_blk")).distinct()
    piece_asin = pieces.join(records.filter(F.col("asin").isNotNull())
                             .select("file_name", "record_line", "asin"),
                             ["file_name", "record_line"])
    return children.withColumn("_blk", blk) \
        .join(piece_asin, ["file_name", "_blk", "record_line"]).drop("_blk")
