"""Analyses of the similar-product link graph.

The graph is an edge DataFrame; iterative algorithms run Spark jobs of one or a few
rounds over it, writing the per-vertex state after each job (to the session's
checkpoint folder) so lineage stays one job long. The driver only sees the
measures of convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.components import connected_components
from shelfscope.functions.skew import PairTable
from shelfscope.session import drop_work_dir, new_work_dir


def mutual_similar_pairs(product_similar: DataFrame) -> DataFrame:
    """Unordered pairs {a, b}, a < b, that list each other as similar."""
    e = product_similar.select("asin", "similar_asin") \
        .filter(F.col("asin") != F.col("similar_asin")).distinct()
    forward = e.filter(F.col("asin") < F.col("similar_asin")) \
        .select(F.col("asin").alias("asin_a"), F.col("similar_asin").alias("asin_b"))
    backward = e.filter(F.col("asin") > F.col("similar_asin")) \
        .select(F.col("similar_asin").alias("asin_a"), F.col("asin").alias("asin_b"))
    return forward.join(backward, ["asin_a", "asin_b"], "left_semi")


def graph_vertices(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Every product asin and every end of a link, dangling ends included."""
    return product.select(F.col("asin").alias("v")) \
        .unionByName(product_similar.select(F.col("asin").alias("v"))) \
        .unionByName(product_similar.select(F.col("similar_asin").alias("v"))) \
        .filter(F.col("v").isNotNull()).distinct()


def similar_components(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Connected components of the undirected link graph, labelled by their smallest asin."""
    found = connected_components(product_similar.select("asin", "similar_asin"))
    return graph_vertices(product, product_similar).withColumnRenamed("v", "id").join(found, "id", "left") \
        .select(F.col("id").alias("asin"), F.coalesce("component", "id").alias("component"))


def similar_pagerank(product: DataFrame, product_similar: DataFrame, damping: float = 0.85,
                     rel_tol: float = 1e-4, max_rounds: int = 500) -> DataFrame:
    """PageRank over distinct directed links without self-links.

    Dangling vertices spread their score evenly, which only scales all scores alike.
    So each vertex starts with 1 and gets ``damping`` times what its links bring, and the
    scores are divided by their sum at the end. Five rounds make one job, in which
    the links stay where they are and only the sums travel.

    Scores only grow. Where the growth of a job is at most half that of the job before, all
    later growth together is at most that of this one; where it isn't, the excess bounds
    the error relative to the exact score. Every value is thus within ``rel_tol``
    (relative) of the exact solution, after a number of rounds that doesn't depend on the
    number of vertices.
    """
    spark = product.sparkSession
    verts = graph_vertices(product, product_similar).checkpoint()
    edges = product_similar.select(F.col("asin").alias("u"), F.col("similar_asin").alias("v")) \
        .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))).distinct()
    weights = edges.groupBy("u").agg((1.0 / F.count("*")).alias("w"))
    links = PairTable(edges.join(weights, "u"), "u", "v", F.first("w").alias("w"))
    folder, schema = new_work_dir(spark, "pagerank"), "v string, inflow double, grown double"
    links.rows.select("v").distinct().select("v", F.lit(0.0).alias("inflow"), F.lit(0.0).alias("grown")) \
        .write.parquet(f"{folder}/0")
    state = spark.read.schema(schema).parquet(f"{folder}/0")
    for number in range(1, max_rounds // 5 + 1):
        flow = state.select("v", "inflow")
        for _ in range(5):
            flow = links.join(flow.withColumnRenamed("v", "u").withColumnRenamed("inflow", "own"), "left").groupBy("v").agg(
                (damping * F.sum(F.col("w") * (1 + F.coalesce("own", F.lit(0.0))))).alias("inflow"))
        grown = F.col("inflow") - F.col("was")
        flow.join(state.select("v", F.col("inflow").alias("was"), F.col("grown").alias("grew")), "v") \
            .select("v", "inflow", grown.alias("grown"), (2 * grown - F.col("grew")).alias("excess")) \
            .write.parquet(f"{folder}/{number}")
        done = spark.read.schema(f"{schema}, excess double").parquet(f"{folder}/{number}")
        change, excess = done.agg(F.max(F.col("grown") / (1 + F.col("inflow"))), F.max("excess")).first()
        state = done.drop("excess")
        drop_work_dir(spark, f"{folder}/{number - 1}")
        if change is None or change + max(excess, 0.0) < rel_tol:
            break
    else:
        raise RuntimeError(f"no convergence within {max_rounds} rounds: last change {change}, wanted {rel_tol}")
    links.drop()
    total = verts.count() + (state.agg(F.sum("inflow")).first()[0] or 0.0)
    return verts.join(state, "v", "left").select(
        F.col("v").alias("asin"), ((1 + F.coalesce("inflow", F.lit(0.0))) / total).alias("score"))
