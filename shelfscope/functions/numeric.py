"""Exact means and half-away-from-zero rounding for report values.

Report values are means rounded to two places, halves away from zero. Doubles
misround values that sit exactly on a half (0.125 stored as 0.12499...), so:

* a mean of integers is computed as an exact decimal quotient of sum and count;
* a mean of ratios is summed as decimals with 18 places (order-independent, so
  the result does not depend on how Spark partitions the rows), rounded to 12
  places to absorb the 1e-18 error of each ratio, then to 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_TYPE = "decimal(15,2)"


def exact_mean_rounded(sum_col: Column, count_col: Column) -> Column:
    """round(sum / count, 2) computed in decimal arithmetic; NULL when count is 0."""
    quotient = sum_col.cast("decimal(20,0)") / count_col.cast("decimal(20,0)")
    return F.when(count_col > 0, F.round(quotient, 2).cast(RESULT_TYPE))


def usefulness(helpful: Column, votes: Column) -> Column:
    """Per-review usefulness as decimal(28,18).

    helpful / votes when votes > 0, 0 when votes is 0, negative or NULL, and
    NULL (ignored by averages) when votes > 0 but helpful is NULL.
    """
    ratio = helpful.cast("decimal(10,0)") / votes.cast("decimal(17,0)")
    return F.when(votes > 0, ratio).otherwise(F.lit(0).cast("decimal(28,18)"))


def mean_of_ratios_rounded(ratio_sum: Column, ratio_count: Column) -> Column:
    """Rounded mean from a decimal sum of ratios and the number of non-NULL ratios."""
    mean = ratio_sum / ratio_count.cast("decimal(20,0)")
    return F.when(ratio_count > 0,
                  F.round(mean.cast("decimal(30,12)"), 2).cast(RESULT_TYPE))
