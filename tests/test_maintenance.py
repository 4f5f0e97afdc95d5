"""Product updates, repairs, loads with a history, and printed reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfscope.plans.printed import NO_ROWS, text_table
from shelfscope.plans.reports import top_reviewers_by_group
from shelfscope.schemas import CATALOG_SCHEMAS

DAY = dt.date(2004, 4, 15)
BROKEN = {  # one group and one category stored twice, rows that name nothing, repeats and bad ratings
    "product_group": [(1, "Book"), (2, "Book"), (3, "Music")],
    "category": [(1, "Jazz[1]"), (2, "Jazz[1]")],
    "reviewer": [("C1",)],
    "product": [("A", "a", 1, 2), ("B", None, None, 3), ("C", "c", 5, 99)],
    "product_category": [("A", 1), ("A", 2), ("B", 2), ("X", 1), ("B", 7)],
    "product_similar": [("A", "B"), ("A", "B"), ("A", "A"), ("A", "X"), ("X", "A")],
    "review": [("A", "C1", DAY, 5, 1, 1), ("A", "C1", DAY, 4, 1, 1), ("A", "C2", DAY, None, 0, 0),
               ("B", "C3", DAY, 6, 1, 1), ("X", "C1", DAY, 3, 1, 1), ("B", "C1", DAY, 3, 1, 1), ("B", "C1", DAY, 3, 1, 1)],
}


def frames(spark, rows):
    return {name: spark.createDataFrame(rows[name], CATALOG_SCHEMAS[name]) for name in CATALOG_SCHEMAS}


def counts(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


def test_text_table(spark):
    rows = spark.createDataFrame([("é", 10), ("long title", None), (None, 7)], "title string, n int")
    lines = text_table(rows.orderBy(F.desc_nulls_last("n"))).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4, 5, 6]
    assert [r.line for r in lines] == [
        "title      | n   ", "-" * 17, "é          | 10  ", "None       | 7   ", "long title | None", "-" * 17]
    assert [tuple(r) for r in text_table(rows.limit(0)).collect()] == [(1, NO_ROWS)]
