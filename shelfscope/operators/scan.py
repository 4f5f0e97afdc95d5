"""Distributed "latest marker so far" scans over the lines of text files.

Cutting a dump into records needs, for every line, facts such as "the last
blank line before me" or "the last ``ASIN:`` line before me" within the same
file. A window over a whole file would run as one task, and a single record
(a product with many reviews) can be a large share of all lines, so neither
the file nor the record may be a window partition.

Instead lines are cut into fixed blocks of ``block_lines`` consecutive line
numbers. Inside a block the scan is a running ``max`` window (at most
``block_lines`` rows per window partition, whatever the skew). A one-row-per-
block summary then carries each block's last marker to the blocks after it.
A huge file has very many blocks as well, so they are scanned the same way:
``block_lines`` blocks form a section, and only one row per section of a file
meets in one window. The summary is joined back on (file, block); adaptive
execution broadcasts it while it is small and falls back to a sort-merge join after.

The lines are shuffled once, by (file, block); the per-block window, the
summary aggregate and the join all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

DEFAULT_BLOCK_LINES = 8192


def latest_marks(lines: DataFrame, marks: dict[str, Column],
                 block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Add, per mark, the latest marker at or before each line of its file.

    ``lines`` needs ``file_name`` and ``line_no``. Each mark is an expression
    that is NULL on lines without the marker and otherwise a value whose order
    follows ``line_no`` (the line number itself, or a struct starting with it),
    so "latest" is "largest". The output keeps all input columns, adds one
    column per mark and ``file_last_line`` (the largest line number of the
    file).
    """
    blk = F.coalesce(F.expr(f"line_no div {int(block_lines)}"), F.lit(-1).cast("bigint"))
    base = (lines.withColumn("_blk", blk)
            .repartition("file_name", "_blk"))
    for name, expr in marks.items():
        base = base.withColumn(f"_m_{name}", expr)

    running = W.partitionBy("file_name", "_blk").orderBy("line_no").rowsBetween(W.unboundedPreceding, W.currentRow)
    scanned = base
    for name in marks:
        scanned = scanned.withColumn(f"_in_{name}", F.max(f"_m_{name}").over(running))

    summary = base.groupBy("file_name", "_blk").agg(
        F.max("line_no").alias("_last"), *[F.max(f"_m_{name}").alias(f"_m_{name}") for name in marks])
    carry = _marks_before(summary, list(marks), block_lines)

    out = scanned.join(carry, ["file_name", "_blk"], "inner")
    for name in marks:
        out = out.withColumn(name, F.greatest(f"_in_{name}", f"_c_{name}"))
    drop = ["_blk"] + [f"_{p}_{name}" for name in marks for p in ("m", "in", "c")]
    return out.drop(*drop)


def _marks_before(summary: DataFrame, names: list[str], section_blocks: int) -> DataFrame:
    """For each block of a file: the latest marks (``_c_*``) of all blocks before it, and ``file_last_line``."""
    def latest_before(rows: DataFrame, *within: str, order: str, prefix: str) -> DataFrame:
        before = W.partitionBy(*within).orderBy(order).rowsBetween(W.unboundedPreceding, -1)
        return rows.select("*", *[F.max(f"_m_{name}").over(before).alias(f"{prefix}{name}") for name in names])

    # Never NULL to the planner: it would filter one use of the lines and shuffle them once more.
    blocks = summary.withColumn("_section", F.coalesce(F.expr(f"_blk div {int(section_blocks)}"), F.lit(-1).cast("bigint")))
    sections = blocks.groupBy("file_name", "_section").agg(
        F.max("_last").alias("_last"), *[F.max(f"_m_{name}").alias(f"_m_{name}") for name in names])
    sections = latest_before(sections, "file_name", order="_section", prefix="_s_") \
        .withColumn("file_last_line", F.max("_last").over(W.partitionBy("file_name"))) \
        .select("file_name", "_section", "file_last_line", *[f"_s_{name}" for name in names])
    return latest_before(blocks, "file_name", "_section", order="_blk", prefix="_b_") \
        .join(sections, ["file_name", "_section"]) \
        .select("file_name", "_blk", "file_last_line",
                *[F.greatest(f"_b_{name}", f"_s_{name}").alias(f"_c_{name}") for name in names])
