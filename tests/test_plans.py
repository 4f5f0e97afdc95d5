"""Physical plans: pushed filters, partial top-k, no Python UDFs, no cartesian products."""

import pytest

from shelfscope import jobs
from shelfscope.operators.records import lenient_lines
from shelfscope.plans.recommend import recommend_products
from shelfscope.sources.dump import read_dump_lines

REPORTS = ["top_sellers_by_group", "most_useful_products", "most_useful_categories",
           "top_reviewers_by_group", "top_positive_reviews_all", "better_selling_similar_all",
           "daily_avg_rating_all", "category_usefulness_all", "group_reviewer_counts",
           "read_dump_records", "extract_reviews", "build_reviews", "check_constraints"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


@pytest.mark.parametrize("name", ["top_sellers_by_group", "top_reviewers_by_group",
                                  "top_positive_reviews_all"])
def test_per_group_top_k_is_partial(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_record_cutting_reads_and_shuffles_lines_once(spark, small_dir):
    df = lenient_lines(read_dump_lines(spark, f"{small_dir}/dump_lines.parquet"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    shuffles = [line for line in final.splitlines()
                if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 1


def test_recommendations_shuffle_the_reviews_once(spark):
    review = spark.range(500).selectExpr("concat('p', id % 40) asin", "concat('c', id % 60) customer_id")
    links = spark.range(200).selectExpr("concat('p', id % 40) asin", "concat('p', id % 37) similar_asin")
    df = recommend_products(review, links, links.selectExpr("asin", "1 salesrank").distinct())
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    dealt = [line for line in final.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 2 and sum("ReusedExchange" in line for line in dealt) == 1


def test_recommendations_deal_out_candidates_by_customer_once(spark):
    review = spark.range(3000).selectExpr("concat('p', id % 97) asin", "concat('c', id % 500) customer_id")
    links = spark.range(97).selectExpr("concat('p', id) asin", "concat('p', (id + 1) % 97) similar_asin")
    df = recommend_products(review, links, links.selectExpr("asin", "1 salesrank"))
    assert df.count() > 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.split("== Initial Plan ==")[0].splitlines() if "Exchange hashpartitioning(customer_id" in line]
    assert len(shuffles) == 1
