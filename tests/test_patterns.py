"""Analyses of the review table against plain computations of the same definitions."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest

from shelfscope import jobs
from shelfscope.plans.backtest import backtest_recommendations
from shelfscope.plans.fair_ratings import adjusted_product_ratings
from shelfscope.plans.patterns import rating_shifts, review_core
from shelfscope.schemas import PRODUCT, PRODUCT_SIMILAR, REVIEW


@pytest.fixture(scope="module")
def reviews(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/review.parquet").collect()


def solved(rows, ridge=5):
    """Offsets from the dense normal equations."""
    rows = [(r[0], r[1], r[3]) for r in rows if r[3] is not None and 1 <= r[3] <= 5]
    mean = sum(r for *_, r in rows) / len(rows)
    names = {("p", a) for a, _, _ in rows} | {("c", c) for _, c, _ in rows}
    at = {name: i for i, name in enumerate(sorted(names))}
    matrix, right = ridge * np.eye(len(at)), np.zeros(len(at))
    for a, c, r in rows:
        i, j = at["p", a], at["c", c]
        matrix[i, i] += 1
        matrix[j, j] += 1
        matrix[i, j] += 1
        matrix[j, i] += 1
        right[[i, j]] += r - mean
    found, count = np.linalg.solve(matrix, right), Counter(a for a, _, _ in rows)
    return {a: (count[a], mean + found[at["p", a]]) for a in count}


def test_adjusted_ratings_equal_the_dense_solution(spark, reviews, small_dir):
    few = [tuple(r) for r in reviews if r.asin < sorted({r.asin for r in reviews})[60]]
    for rows in (few, few[:1] * 3, [("A", f"C{i % 7}", date(2000, 1, 1), 4, 0, 0) for i in range(20)]):
        want = solved(rows)
        got = {r.asin: r for r in adjusted_product_ratings(spark.createDataFrame(rows, REVIEW)).collect()}
        assert got.keys() == want.keys()
        for asin, (n, score) in want.items():
            assert got[asin].n_ratings == n and got[asin].score == pytest.approx(score, abs=1e-4)
    assert adjusted_product_ratings(spark.createDataFrame([], REVIEW)).count() == 0


def shifts(rows):
    by_asin = defaultdict(list)
    for asin, _, day, rating, *_ in rows:
        if rating is not None and 1 <= rating <= 5:
            by_asin[asin].append((day, rating))

    def spread(values):
        return sum(v * v for v in values) - Fraction(sum(values) ** 2, len(values))

    def mean(values):
        return (Decimal(sum(values)) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    out = {}
    for asin, found in by_asin.items():
        best = None
        for day in sorted({d for d, _ in found})[1:]:
            a, b = [r for d, r in found if d < day], [r for d, r in found if d >= day]
            if sum(a) * len(b) != sum(b) * len(a) and (best is None or spread(a) + spread(b) < best[0]):
                best = (spread(a) + spread(b), day, len(a), len(b), mean(a), mean(b))
        if best:
            out[asin] = best[1:]
    return out


def test_rating_shifts_equal_all_splits(spark, reviews):
    most = Counter(r.asin for r in reviews).most_common(1)[0][0]
    rows = [tuple(r) for r in reviews if r.asin != most]
    # Made-up ties: a rise and its mirror image, and a product without any change.
    start = date(2001, 1, 1)
    rows += [("TIE", "C", start + timedelta(i), r, 0, 0) for i, r in enumerate((1, 5, 1, 5))]
    rows += [("FLAT", "C", start + timedelta(i), 3, 0, 0) for i in range(4)]
    got = {r.asin: tuple(r)[1:] for r in rating_shifts(spark.createDataFrame(rows, REVIEW)).collect()}
    assert got == shifts(rows)
    mirrored = [(*r[:3], r[3] and 6 - r[3], *r[4:]) for r in rows]
    turned = rating_shifts(spark.createDataFrame(mirrored, REVIEW)).collect()
    assert {r.asin: r.shift_date for r in turned} == {a: v[0] for a, v in got.items()}


def test_review_core_equals_peeling(spark, reviews):
    rows = [tuple(r) for r in reviews]
    # A made-up chain that comes apart one link at a time, and a full block of 5 x 5 that stays.
    rows += [(f"P{i}", f"Q{i + d}", None, 5, 0, 0) for i in range(12) for d in (0, 1)]
    rows += [(f"X{i}", f"Y{j}", None, None, 0, 0) for i in range(5) for j in range(5)] * 2
    for k in (2, 5):
        pairs = {r[:2] for r in rows}
        while True:
            products, customers = Counter(a for a, _ in pairs), Counter(c for _, c in pairs)
            kept = {(a, c) for a, c in pairs if products[a] >= k and customers[c] >= k}
            if kept == pairs:
                break
            pairs = kept
        got = Counter(map(tuple, review_core(spark.createDataFrame(rows, REVIEW), k).collect()))
        assert got == Counter(r for r in rows if r[:2] in pairs) and pairs


def test_backtest_equals_a_count_by_hand(spark):
    # Made-up customers: A and B reviewed before and after the cut, C only before it, D only after.
    old, new = date(2005, 1, 1), date(2006, 1, 1)
    rows = [("P1", "A", old), ("P2", "A", old), ("P1", "B", old), ("P1", "B", old), ("P3", "C", old), ("P2", "C", old),
            ("P9", "C", old), ("P3", "A", new), ("P3", "B", new), ("P4", "B", new), ("P2", "D", new)]
    review = spark.createDataFrame([(*r, None, 0, 0) for r in rows], REVIEW)
    product = spark.createDataFrame([(f"P{i}", None, i, 1) for i in range(1, 6)], PRODUCT)
    similar = spark.createDataFrame([("P1", "P4"), ("P1", "P5"), ("P2", "P3"), ("P1", "P1")], PRODUCT_SIMILAR)
    got = {(r.method, r.pos): (r.n_recommended, r.n_hits)
           for r in backtest_recommendations(review, similar, product, k=3).collect()}
    # Popular before the cut: P1 and P2 (two customers each), then P3; A is offered P3, B is offered P2 and P3.
    # Similar: A is offered P3, P4, P5 by rank, B is offered P4 and P5.
    assert got == {("popular", 1): (2, 1), ("popular", 2): (1, 1), ("popular", 3): (0, 0),
                   ("similar", 1): (2, 2), ("similar", 2): (2, 0), ("similar", 3): (1, 0)}


def test_popular_products_skip_what_was_reviewed(spark, small_dir):
    from shelfscope.plans.backtest import popular_products
    review = spark.read.parquet(f"{small_dir}/review.parquet")
    product = spark.read.parquet(f"{small_dir}/product.parquet")
    customers = review.select("customer_id").distinct()
    got = defaultdict(dict)
    for r in popular_products(review, product, customers).collect():
        got[r.customer_id][r.pos] = r.asin
    stored, seen, count = {r.asin for r in product.collect()}, defaultdict(set), Counter()
    for r in review.select("asin", "customer_id").distinct().collect():
        seen[r.customer_id].add(r.asin)
        count[r.asin] += r.asin in stored
    ranking = sorted((a for a in count if count[a]), key=lambda a: (-count[a], a))
    for customer, own in seen.items():
        free = [a for a in ranking if a not in own][:10]
        assert got[customer] == dict(enumerate(free, 1))


def test_jobs_run(spark, small_dir):
    scores = jobs.adjusted_product_ratings(spark, small_dir)
    assert scores.filter("score is null or n_ratings < 1").isEmpty() and not scores.isEmpty()
    assert jobs.backtest_recommendations(spark, small_dir).count() == 20


def test_rating_shifts_take_more_tasks_for_more_reviews(spark, small_dir, monkeypatch):
    review = spark.read.parquet(f"{small_dir}/review.parquet")
    want = sorted(rating_shifts(review).collect())
    monkeypatch.setattr("shelfscope.plans.patterns._TASK_REVIEWS", 200)
    shifts = rating_shifts(review)
    assert shifts.rdd.getNumPartitions() == review.count() // 200 > 4
    assert sorted(shifts.collect()) == want
