"""End to end on the six-record golden dump: staging, load, reports, strict dialect, delete."""

from datetime import date
from decimal import Decimal

import pytest

from golden import GOLDEN, lines_df, p
from shelfscope.operators import extract as X
from shelfscope.operators import strict as S
from shelfscope.operators.records import lenient_lines


@pytest.fixture(scope="module")
def dump(spark):
    return lines_df(spark, GOLDEN, "golden.txt")


def test_records(dump):
    recs = X.read_dump_records(lenient_lines(dump)).orderBy("first_line").collect()
    assert [(r.first_line, r.asin, r.closed) for r in recs] == [
        (1, None, True), (4, p(0), True), (8, p(1), True), (26, p(2), True),
        (38, p(3), True), (49, p(4), True), (58, p(4), True)]
    assert recs[2].last_line == 24 and recs[2].n_lines == 17


def _cols(df, *names):
    return [tuple(r[n] for n in names) for r in df.collect()]


def test_strict_dialect(dump):
    sd = S.StrictDump(dump)
    nested = {r.asin: r for r in S.extract_nested(sd).collect()}
    assert S.extract_nested(sd).count() == 6
    assert S.extract_similar_capped(sd).count() == 7
    assert nested[p(2)].similars == [p(1)]
    p3 = nested[p(3)]
    assert p3.group_name == "Video" and p3.salesrank is None and p3.reviews == []
    assert [[(x.name, x.id) for x in path] for path in p3.category_paths] == [[("Games", 6)]]
    assert sum(len(r.category_paths) for r in S.extract_nested(sd).collect()) == 4
    assert S.extract_reviews_strict(sd).count() == 9
