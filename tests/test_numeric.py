"""Rounded means equal exact fractions rounded half away from zero."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions.numeric import exact_mean_rounded, mean_of_ratios_rounded, usefulness


def half_up(q: Fraction) -> Decimal:
    scaled = q * 100
    whole = scaled.numerator // scaled.denominator
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return Decimal(whole) / Decimal(100)


GROUPS = st.lists(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 12)),
                           min_size=1, max_size=12), min_size=1, max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=GROUPS)
def test_means_are_exact(spark, groups):
    rows = [(g, h, v) for g, pairs in enumerate(groups) for h, v in pairs]
    df = spark.createDataFrame(rows, "g int, helpful int, votes int")
    u = usefulness(F.col("helpful"), F.col("votes"))
    got = {r.g: (r.mean_votes, r.mean_ratio) for r in df.groupBy("g").agg(
        exact_mean_rounded(F.sum("votes"), F.count("votes")).alias("mean_votes"),
        mean_of_ratios_rounded(F.sum(u), F.count(u)).alias("mean_ratio")).collect()}
    for g, pairs in enumerate(groups):
        votes = Fraction(sum(v for _, v in pairs), len(pairs))
        ratios = sum((Fraction(h, v) if v > 0 else Fraction(0)) for h, v in pairs) / len(pairs)
        assert got[g] == (half_up(votes), half_up(ratios))


def test_thirds_and_zeros_round_up(spark):
    # Three ratios of 1/3 and five of 0: an exact 0.125, which rounds to 0.13.
    df = spark.createDataFrame([(1, 3)] * 3 + [(0, 4)] * 5, "helpful int, votes int")
    u = usefulness(F.col("helpful"), F.col("votes"))
    row = df.agg(mean_of_ratios_rounded(F.sum(u), F.count(u)).alias("m")).collect()[0]
    assert row.m == Decimal("0.13")
