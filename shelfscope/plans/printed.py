"""Reports as complete plain-text tables, for terminals and log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from shelfscope.plans.reports import most_rows_asin, product_report

NO_ROWS = "Nenhum resultado encontrado."


def text_table(report: DataFrame) -> DataFrame:
    """The lines (line_no from 1, line) of a report's table, rows in the report's order.

    Column names, hyphens, every row, hyphens; values are padded to their
    column's width. NULL prints as ``None``; a report without rows is the one
    line ``NO_ROWS``. Meant for results a person reads: all lines are numbered
    in one task.
    """
    names = report.columns
    head = report.sparkSession.range(1).select(F.lit(-1).cast("long").alias("_at"), *[F.lit(c).alias(c) for c in names])
    body = report.select(F.monotonically_increasing_id().alias("_at"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("None")).alias(c) for c in names])
    every = W.partitionBy(F.lit(0))
    cells = [F.rpad(F.col(c), F.max(F.char_length(c)).over(every), F.lit(" ")) for c in names]
    rows = head.unionByName(body).select(
        F.row_number().over(every.orderBy("_at")).alias("no"), F.count("*").over(every).alias("n"),
        F.concat_ws(" | ", *cells).alias("line"))

    def at(number, line):
        return F.struct(number.cast("long").alias("line_no"), line.alias("line"))

    hyphens = F.repeat(F.lit("-"), F.char_length("line"))
    lines = F.when(F.col("no") > 1, F.array(at(F.col("no") + 1, F.col("line")))) \
        .when(F.col("n") == 1, F.array(at(F.lit(1), F.lit(NO_ROWS)))) \
        .otherwise(F.array(at(F.lit(1), F.col("line")), at(F.lit(2), hyphens), at(F.col("n") + 2, hyphens)))
    return rows.select(F.inline(lines))


def printed_reports(tables, asin: str | None = None) -> DataFrame:
    """All reports on a product (default: the most reviewed one) and on the catalog, line by line."""
    if asin is None:
        asin = tables["review"].sparkSession.range(1).select(most_rows_asin(tables["review"])).first()[0]
    out = None
    for name, report in product_report(tables, asin).items():
        lines = text_table(report).select(F.lit(name).alias("report"), "line_no", "line")
        out = lines if out is None else out.unionByName(lines)
    return out
