import re
from collections import defaultdict
from itertools import permutations

from shelfscope.llm import audit, jobs

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def by_hand(docs, labels):
    """All counts by applying every order of the filters to every document."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    rows, own = defaultdict(lambda: dict.fromkeys(COUNTS, 0)), defaultdict(int)
    for i, text, source in docs:
        text, part = text or "", source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i}.items() if failed}
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                row, failed = rows[part, order, step], letter in fails
                row["removed"] += failed and not gone
                row["redundant"] += failed and gone
                row["unique_fails"] += fails == {letter}
                row["good_lost"] += failed and not gone and i in good
                row["toxic_lost"] += failed and not gone and i in toxic
                own[part, letter] += failed and not gone
                gone |= failed
                row["kept"] += not gone
    for (part, order, step), row in rows.items():
        row["shapley"] = own[part, order[step - 1]]
    return rows


def compare(got, docs, labels):
    got = {(r.part, r.filter_order, r.step): {c: r[c] for c in COUNTS} for r in got.collect()}
    assert got == by_hand(docs, labels)


def test_equals_applying_every_order(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = ["", None, "", "short", "short", long, long, long + " #", "THE END " * 30, "the end " * 30, long.upper(),
             "a  b\t\nc\x0b\x0cd\r" * 20, "É À " * 40, " " + long + " ", "x" * 100_000, "short "]
    docs = [(i, t, ("a", "b", None)[i % 3]) for i, t in enumerate(texts)]
    docs += [(3, "short", "a"), (None, "short", "b"), (None, long, "b"), (5, "other text", "")]
    labels = [(3, 1, 1), (3, 0, 0), (6, 1, 0), (7, None, 1), (8, 0, 1), (None, 1, 1), (99, 1, 1)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, mask int")
    flags = audit.failed_filters(table)
    compare(audit.order_effects(audit.count_masks(flags, spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"))), docs, labels)
    assert audit.failed_filters(table.limit(0)).count() == 0


def test_job_equals_applying_every_order(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    compare(jobs.filter_interactions(spark, small_dir), docs, labels)


def test_marks_clear_most_unique_texts_and_no_repeated_one(spark):
    # Made-up hashes: 20,000 unique ones and 1,000 that occur twice.
    hashes = spark.range(22_000).selectExpr("xxhash64(id % 21000) as hash", "id % 21000 < 1000 as twice")
    possible = audit.may_repeat(audit.repeated_marks(hashes.select("hash")), hashes)
    kept = {r.twice: r["count"] for r in hashes.filter(possible("hash")).groupBy("twice").count().collect()}
    assert kept[True] == 2000 and kept.get(False, 0) < 400
