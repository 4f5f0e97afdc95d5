"""Approximate reports with bounded memory per task.

* Distinct reviewers per group: one HyperLogLog sketch per product (partial
  aggregation on the map side, so a product with a huge share of reviews is one
  sketch), joined to the group, then sketch unions per group.
* Sales-rank quantiles per group: ``percentile_approx`` (a mergeable sketch).
* Heaviest reviewers: a Misra-Gries summary with a fixed number of counters per
  partition, computed over Arrow batches; summing the partition summaries
  undercounts any customer by at most N / (counters + 1), which bounds the
  candidate list; the candidates are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.plans.reports import products_with_group


def approx_distinct_reviewers_by_group(review: DataFrame, product: DataFrame,
                                       product_group: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customer_id per group name (about 1% standard error at lg_k=14)."""
    per_asin = review.filter(F.col("customer_id").isNotNull()).groupBy("asin") \
        .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sk"))
    groups = products_with_group(product, product_group).select("asin", "group_name")
    return per_asin.join(groups, "asin").groupBy("group_name") \
        .agg(F.hll_union_agg("sk", True).alias("sk")) \
        .select("group_name", F.hll_sketch_estimate("sk").cast("double").alias("n_customers"))


def approx_salesrank_quantiles_by_group(product: DataFrame, product_group: DataFrame,
                                        accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of positive sales ranks per group (rank error 1/accuracy)."""
    ranked = products_with_group(product, product_group).filter(F.col("salesrank") > 0)
    q = F.percentile_approx("salesrank", [0.5, 0.9], accuracy)
    return ranked.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("n_products"), q.alias("q")) \
        .select("group_name", "n_products", F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"))


def _misra_gries(counters: int):
    import pandas as pd

    def run(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            ids = pdf["customer_id"].dropna()
            total += len(pdf)
            counts = counts.add(ids.value_counts(), fill_value=0)
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"customer_id": counts.index.astype(str),
                            "n": counts.values.astype("int64"), "total": 0})
        yield pd.concat([out, pd.DataFrame({"customer_id": [None], "n": [0], "total": [total]})])

    return run


def approx_top_reviewers(review: DataFrame, share_min: float = 0.001, share_max: float = 0.0005,
                         counters: int = 10000) -> DataFrame:
    """Customers with at least ``share_min`` of all rows (none below ``share_max``).

    A Misra-Gries pass proposes candidates: its estimates undercount by at most
    N / (counters + 1) rows, so every customer above ``share_min`` is proposed.
    Candidates whose estimate reaches the cut-off (halfway between the shares)
    are at most 1 / cut-off customers, since estimates sum to at most N; their
    exact counts come from one more scan, joined against that bounded list.
    """
    summary = review.select("customer_id").mapInPandas(
        _misra_gries(counters), "customer_id string, n long, total long")
    merged = summary.groupBy("customer_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    n_rows = merged.filter(F.col("customer_id").isNull()).select("total").scalar()
    cut = (share_min + share_max) / 2.0
    candidates = merged.filter(F.col("customer_id").isNotNull()) \
        .filter(F.col("n") >= F.lit(cut) * n_rows).select("customer_id")
    exact = review.select("customer_id").join(F.broadcast(candidates), "customer_id") \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return exact.filter(F.col("n") >= F.lit(cut) * n_rows) \
        .select("customer_id", F.col("n").cast("double").alias("n_reviews"))
