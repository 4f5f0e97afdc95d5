"""Hot-key splitting joins equal plain joins, and send hot keys through a broadcast."""

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.skew import PairTable, hot_keys, join_splitting_hot_keys


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up fact rows: key "hot" holds a third of them; some keys are NULL or unknown.
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(580)] \
        + [(None, i) for i in range(10)] + [("nowhere", i) for i in range(10)]
    big = spark.createDataFrame(rows, "key string, v int")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(40)],
                                "key string, label string")
    return big, dim


def test_hot_keys_are_bounded(tables):
    big, _ = tables
    assert hot_keys(big, "key", parts=4) == {"hot": 2}
    assert len(hot_keys(big, "key", parts=8)) <= 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(tables, how):
    big, dim = tables
    got = join_splitting_hot_keys(big, dim, "key", how, parts=4)
    want = big.join(dim, "key", how)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_hot_rows_take_the_broadcast_path(tables):
    big, dim = tables
    df = join_splitting_hot_keys(big, dim, "key", "inner", parts=4)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text


def test_pairs_are_not_shuffled_again_by_joins(spark):
    rows = spark.range(4000).selectExpr("if(id % 2 = 0, 'hot', concat('k', id % 300)) key", "id % 700 other", "id v")
    pairs = PairTable(rows, "key", "other", F.sum("v").alias("v"))
    dim = rows.select("key").distinct().withColumn("w", F.length("key"))
    joined = pairs.join(dim.hint("merge"))
    want = rows.join(dim, "key").groupBy("key", "other", "w").agg(F.sum("v").alias("v"))
    assert sorted(joined.select("key", "other", "w", "v").collect()) == sorted(want.collect())
    plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    above = plan[:plan.index("InMemoryTableScan")]
    assert "SortMergeJoin" in above and "Exchange" not in above
    assert pairs.rows.filter("key = 'hot'").select("_salt").distinct().count() > 1
    pairs.drop()
