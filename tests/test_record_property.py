"""Record cutting equals a plain sequential scan, for random dumps and tiny blocks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfscope.operators.records import lenient_lines, strict_lines
from shelfscope.schemas import DUMP_LINES

# Made-up line kinds: blank, whitespace-only, ASIN (possibly empty), Id, child lines.
LINE = st.sampled_from(["", "   ", "\t\r", "ASIN: A1", "ASIN: B2 ", "ASIN:", "Id: 3",
                        "  title: t", "    2003-1-1  cutomer: C  rating: 5  votes: 1  helpful: 1",
                        "   |Cat[1]", "  reviews: total: 1", "  categories: 1"])
FILES = st.lists(st.lists(LINE, min_size=1, max_size=40), min_size=1, max_size=3)


def brute_lenient(files):
    out = []
    for f, lines in enumerate(files):
        start, asin = None, None
        for i, line in enumerate(lines, 1):
            text = line.rstrip()
            if text == "":
                start, asin = None, None
                continue
            if start is None:
                start = i
            if text.startswith("ASIN:"):
                asin = text[5:].strip()
            out.append((f"f{f}", i, start, asin))
    return sorted(out)


def brute_strict(files):
    out = []
    for f, lines in enumerate(files):
        rec, rev, cat = None, None, None
        for i, line in enumerate(lines, 1):
            if line.startswith("Id:"):
                rec, rev, cat = i, None, None
            if rec is None:
                continue
            if line.startswith("  reviews:"):
                rev = i
            if line.startswith("  categories: 1"):
                cat = i
            out.append((f"f{f}", i, rec, rev is not None and (cat is None or cat < rev)))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=FILES, block=st.integers(min_value=1, max_value=5))
def test_cutting_matches_sequential_scan(spark, files, block):
    rows = [(f"f{f}", i + 1, line) for f, lines in enumerate(files) for i, line in enumerate(lines)]
    dump = spark.createDataFrame(rows, DUMP_LINES)
    got = sorted(tuple(r) for r in lenient_lines(dump, block_lines=block)
                 .select("file_name", "line_no", "first_line", "asin").collect())
    assert got == brute_lenient(files)
    got_strict = sorted(tuple(r) for r in strict_lines(dump, block_lines=block)
                        .select("file_name", "line_no", "record_line", "in_reviews").collect())
    assert got_strict == brute_strict(files)
