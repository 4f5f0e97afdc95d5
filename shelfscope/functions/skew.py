"""Joins that spread hot keys over many tasks.

A fact table joined to a dimension on a key where one key may hold a large
share of all rows (a product with a third of all reviews, a product most links
point to): a shuffle join would send all of that key's rows to one task.

The hot keys are estimated first, in one pass over the key column. A key is hot
when it holds more than 1/P of the rows, P being the shuffle partition count, so
there are at most P of them. Rows with a hot key get one of a few salts, the more
the larger the key's share, and the dimension rows of hot keys are repeated for
each salt: about 2 P rows more in all. The big table is then read and shuffled
once. Which keys count as hot never changes the result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parts(df: DataFrame, parts: int | None) -> int:
    return parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(big: DataFrame, key: str, parts: int | None = None) -> dict:
    """Keys that hold more than about 1/``parts`` of ``big``'s rows, each with how many such parts it fills."""
    p = min(_parts(big, parts), 10_000)
    top, rows = big.filter(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k({key}, {p}, {10 * p})"), F.count("*")).first()
    return {r["item"]: min(-(-r["count"] * p // rows), p) for r in top or [] if r["count"] * p > rows}


def _salts(key: str, hot: dict) -> Column:
    """The number of salts of each row's key: a power of two for hot ones, so few lists of keys are compared."""
    by_number: dict[int, list] = {}
    for value, filled in hot.items():
        by_number.setdefault(1 << (filled - 1).bit_length(), []).append(value)
    salts = F.lit(1)
    for number, values in by_number.items():
        salts = F.when(F.col(key).isin(values), F.lit(number)).otherwise(salts)
    return salts


def join_splitting_hot_keys(big: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                            parts: int | None = None) -> DataFrame:
    """``big.join(dim, key, how)`` with the rows of hot keys spread over many tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; rows with a NULL key
    keep their usual join semantics.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("how must be 'inner', 'left', 'left_semi' or 'left_anti'")
    hot = hot_keys(big, key, parts)
    if not hot:
        return big.join(dim, key, how)
    salts = _salts(key, hot)
    spread = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), salts))
    repeated = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts.cast("long") - 1)))
    return spread.join(repeated, [key, "_salt"], how).drop("_salt")


def salted(rows: DataFrame, key: str, other: str, hot: dict) -> tuple[DataFrame, list[str]]:
    """``rows`` with a salt that spreads those of ``hot`` keys by ``other``, and the columns to deal them out by."""
    # Never NULL to the planner: it would filter one use of the rows and shuffle them once more.
    salt = F.coalesce(F.pmod(F.xxhash64(other), _salts(key, hot)), F.lit(0).cast("long"))
    return rows.withColumn("_salt", salt), [key, "_salt"] if hot else [key]


class PairTable:
    """Distinct pairs of (``key``, ``other``) that stay dealt out by ``key``, for jobs that join them round after round.

    They are shuffled once and kept on the executors' disks; each join then moves only the
    table they are joined to. The pairs of a hot key are spread over several partitions.
    """

    def __init__(self, rows: DataFrame, key: str, other: str, *values: Column, keep: bool = True):
        """``values`` are aggregates over the rows of a pair. Without ``keep`` the disks are
        not used; then a single query still shuffles the pairs just once."""
        self._key = key
        hot = hot_keys(rows, key)
        self._salts = _salts(key, hot)
        dealt, self._on = salted(rows, key, other, hot)
        dealt = dealt.repartition(_parts(rows, None), *self._on)
        grouped = dealt.groupBy(*self._on, other)
        self.rows = grouped.agg(*values) if values else dealt.select(*self._on, other).distinct()
        if keep:
            self.rows.persist(StorageLevel.DISK_ONLY)

    def join(self, dim: DataFrame, how: str = "inner") -> DataFrame:
        """The pairs joined to ``dim`` on the key, ``how`` as in :func:`join_splitting_hot_keys`."""
        if "_salt" in self._on:
            dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), self._salts.cast("long") - 1)))
        return self.rows.join(dim, self._on, how).drop("_salt")

    def drop(self) -> None:
        """Free the disks; the pairs must not be used afterwards."""
        self.rows.unpersist()
