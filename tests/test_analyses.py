"""Jobs without exact SQL, checked against brute force or held-out accuracy."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfscope.plans import graph as G


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_components_on_a_long_chain(spark):
    # Made-up chain graph: labels must travel the whole path.
    links = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(300)]
    ps = spark.createDataFrame(links, "asin string, similar_asin string")
    prod = spark.createDataFrame([("z9999",)], "asin string")
    got = {r.asin: r.component for r in G.similar_components(prod, ps).collect()}
    assert set(got.values()) == {"v0000", "z9999"} and len(got) == 302


def test_pagerank_rounds_do_not_grow_with_the_graph(spark):
    links = spark.range(3000).selectExpr("id", "explode(array('ab', 'cb', 'ba')) ends").selectExpr(
        "concat(left(ends, 1), id) asin", "concat(right(ends, 1), id) similar_asin")
    found = G.similar_pagerank(links.select("asin"), links, max_rounds=100).groupBy(F.left("asin", F.lit(1))).agg(
        F.min("score"), F.max("score")).collect()
    base = 0.15 / 9000
    b = base * (1 + 0.85 * 2) / (1 - 0.85 ** 2)
    want = {"a": base + 0.85 * b, "b": b, "c": base}
    assert all(abs(v / want[r[0]] - 1) < 1e-3 for r in found for v in r[1:]) and len(found) == 3
