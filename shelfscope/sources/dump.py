"""Reading product dumps as a DataFrame of lines (file_name, line_no, line).

Dumps arrive either already as a line table (Parquet) or as raw text files.
For text, line numbers are recovered in parallel: each input split is read by
one task in order, so a line's number is its position within the split plus
the number of lines in the earlier splits of the same file. The per-split
counts form a small table (one row per split) that is prefix-summed per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from shelfscope.schemas import DUMP_LINES


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored line table with the fixed (file_name, line_no, line) schema."""
    return spark.read.schema(DUMP_LINES).parquet(path)


def _unescaped(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_dump_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw dump text files as (file_name, line_no, line).

    Lines are split on ``\\n`` only, so a CRLF file keeps its ``\\r`` (the strict
    dialect needs it; the lenient one strips trailing white space anyway).
    file_name is the file's whole path, so files of one name in several folders stay
    apart. Files in a folder ``file_name=<name>``, as ``write_dump_files`` lays them
    out, have that name.
    """
    raw = spark.read.option("lineSep", "\n").text(paths) \
        .select(F.col("value").alias("line"),
                F.col("_metadata.file_path").alias("_path"),
                F.col("_metadata.file_block_start").alias("_split"),
                F.monotonically_increasing_id().alias("_mid"))
    # Within a split, rows are contiguous and in file order, so ids increase.
    splits = raw.groupBy("_path", "_split").agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_n"))
    offsets = splits.select(
        "_path", "_split", "_first_mid",
        F.coalesce(F.sum("_n").over(W.partitionBy("_path").orderBy("_split")
                                    .rowsBetween(W.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    # Folder names are escaped once by Spark, and the path as a whole once more.
    folder = _unescaped(_unescaped(F.regexp_extract("_path", "/file_name=([^/]*)/[^/]*$", 1)))
    # One row per split: small by construction. Otherwise all lines would be shuffled to meet it.
    return raw.join(F.broadcast(offsets), ["_path", "_split"]).select(
        F.when(folder != "", folder).otherwise(F.col("_path")).alias("file_name"),
        (F.col("_before") + F.col("_mid") - F.col("_first_mid") + 1).alias("line_no"),
        "line")


def write_dump_files(lines: DataFrame, folder: str) -> None:
    """Write dump lines as text files, one in a subfolder of ``folder`` for each ``file_name``."""
    lines.repartition("file_name").sortWithinPartitions("file_name", "line_no") \
        .select("file_name", "line").write.partitionBy("file_name").text(folder)
