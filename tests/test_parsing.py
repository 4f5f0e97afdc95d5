"""Field rules of the dump dialects, and properties of the distributed record cutting."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from golden import lines_df
from shelfscope.operators import extract as X
from shelfscope.operators import strict as S
from shelfscope.operators.records import lenient_lines, strict_lines
from shelfscope.schemas import DUMP_LINES
from shelfscope.sources.dump import read_dump_lines, read_dump_text, write_dump_files


def products(spark, text):
    return {r.asin: r for r in X.extract_products(lenient_lines(lines_df(spark, text))).collect()}


@pytest.mark.parametrize("rank,expected", [
    ("NA", None), ("", None), ("12.0", None), ("1,204", None), ("-1", -1), ("0", 0),
    ("+7", 7), ("99999999999", None)])
def test_salesrank_values(spark, rank, expected):
    text = f"ASIN: A1\n  salesrank: {rank}\n\n"
    assert products(spark, text)["A1"].salesrank == expected


def test_title_cut_at_second_label_and_last_line_wins(spark):
    text = ("  title: Early\nASIN: A1\n  title: Harbour Subtitle: A Guide\n"
            "  group: Video Games\n  group: \n\n")
    row = products(spark, text)["A1"]
    assert row.title == "Harbour Sub"
    assert row.group_name == ""


def test_open_record_at_end_of_file_is_not_a_product(spark):
    text = "ASIN: A1\n  title: x\n\nASIN: A2\n  similar: 1  A1"
    ann = lenient_lines(lines_df(spark, text))
    assert set(products(spark, text)) == {"A1"}
    assert [tuple(r) for r in X.extract_similar(ann).select("asin", "similar_asin").collect()] == [
        ("A2", "A1")]


def test_review_lines(spark):
    # Made-up review lines covering case, spacing and invalid dates.
    text = ("ASIN: A1\n"
            "    2003-2-30  cutomer: CA  rating: 5  votes: 1  helpful: 1\n"
            "    2003-2-3  CUSTOMER:CB  rating:4  votes:2  helpful:3\n"
            "    0000-1-1  cutomer: CC  rating: 5  votes: 1  helpful: 1\n"
            "    2003-2-4  cutomer: CD  rating: 6  votes: 1  helpful: 1\n"
            "    2003-2-5  cutomer: CE  rating: 99999999999  votes: 1  helpful: 1\n"
            "    not a review\n"
            "   |Cat[1]\n\n")
    ann = lenient_lines(lines_df(spark, text))
    reviews = X.extract_reviews(ann).orderBy("line_no").collect()
    assert [(r.customer_id, r.review_date, r.rating, r.votes, r.helpful) for r in reviews] == [
        ("CB", date(2003, 2, 3), 4, 2, 3), ("CD", date(2003, 2, 4), 6, 1, 1)]
    reasons = {r.line_no: r.reason for r in X.rejected_review_lines(ann).collect()}
    assert reasons == {2: "bad_date", 4: "bad_date", 5: "bad_rating", 6: "out_of_range",
                       7: "no_match"}


def test_blank_line_inside_record_drops_later_children(spark):
    text = "ASIN: A1\n  title: t\n\n    2003-1-1  cutomer: CA  rating: 5  votes: 1  helpful: 1\n\n"
    ann = lenient_lines(lines_df(spark, text))
    assert X.extract_reviews(ann).count() == 0


@pytest.mark.parametrize("block_lines", [1, 2, 3, 7])
def test_block_size_does_not_change_results(spark, small_dir, block_lines):
    """Tiny blocks force every record across many blocks, exercising the carries."""
    dump = read_dump_lines(spark, f"{small_dir}/dump_lines.parquet")
    want = lenient_lines(dump)
    got = lenient_lines(dump, block_lines=block_lines)
    cols = ["file_name", "line_no", "first_line", "asin", "file_last_line"]
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    assert got.count() == want.count()
    a = S.StrictDump(dump)
    b = S.StrictDump(dump)
    b.lines = strict_lines(dump, block_lines=block_lines)
    assert a.lines.exceptAll(b.lines).count() == 0 and a.lines.count() == b.lines.count()


def test_text_source_round_trip(spark, small_dir, tmp_path):
    """Dump files written as text (made up from the line table) read back identically,
    also when each file is cut into many input splits."""
    dump = read_dump_lines(spark, f"{small_dir}/dump_lines.parquet")
    for name in [r.file_name for r in dump.select("file_name").distinct().collect()]:
        rows = dump.filter(F.col("file_name") == name).orderBy("line_no").collect()
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as fh:
            fh.writelines(r.line + "\n" for r in rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_dump_text(spark, str(tmp_path))
        assert back.rdd.getNumPartitions() > 4
        back = back.withColumn("file_name", F.regexp_extract("file_name", "[^/]+$", 0))
        assert back.exceptAll(dump).count() == 0 and dump.exceptAll(back).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_strict_fields(spark):
    text = ("Id: 7\nASIN: A1\n  title:   Tidy  \n  group: Video Games\n  salesrank: 1,204\n"
            "  salesrank: -5\n  similar: 2  B1  B2  B3\n  similar: 1  B4\n"
            "   |Books[1]|Jazz[x][2]|Plain|\n    |Deep[3]\n"
            "  reviews: total: 1\n"
            "    2003-7-4  cutomer: CA  rating: 5  votes: 1  helpful: 1\n"
            "    2003-7-5  customer: CB  rating: 5  votes: 1  helpful: 1\n"
            "  categories: 1\n"
            "    2003-7-6  cutomer: CC  rating: 5  votes: 1  helpful: 1\n")
    sd = S.StrictDump(lines_df(spark, text))
    row = S.extract_nested(sd).collect()[0]
    assert (row.asin, row.title, row.group_name, row.salesrank) == ("A1", "Tidy", "Video", 1)
    assert row.similars == ["B1", "B2", "B4"]
    assert [[(x.name, x.id) for x in path] for path in row.category_paths] == [
        [("Books", 1), ("Jazz[x]", 2)]]
    assert [r.customer_id for r in row.reviews] == ["CA"]
    flat = S.flat_layout(sd)
    assert flat["products"].collect()[0].product_id == 7
    assert sorted(tuple(r) for r in flat["categories"].collect()) == [(1, "Books"), (2, "Books|Jazz[x]")]


def test_text_source_keeps_cr_and_last_line(spark, tmp_path):
    # Made-up CRLF file whose last line has no line break.
    (tmp_path / "crlf.txt").write_bytes(b"Id: 1\r\nASIN: A1\r\n\r\nASIN: A2")
    path = str(tmp_path / "crlf.txt")
    rows = sorted(tuple(r) for r in read_dump_text(spark, path).collect())
    name = f"file:{path}"
    assert rows == [(name, 1, "Id: 1\r"), (name, 2, "ASIN: A1\r"), (name, 3, "\r"), (name, 4, "ASIN: A2")]


def test_written_dump_files_keep_their_names(spark, tmp_path):
    # Made-up names whose paths sort otherwise than the names do, or need escaping.
    names = ["dump.txt", "dump.txt.1", "a b+c%.txt", "x=y#é.txt"]
    lines = spark.createDataFrame([(n, i, f"line {i}") for n in names for i in (1, 2, 3)], DUMP_LINES)
    write_dump_files(lines, str(tmp_path / "dumps"))
    back = read_dump_text(spark, str(tmp_path / "dumps"))
    assert sorted(back.collect()) == sorted(lines.collect())
