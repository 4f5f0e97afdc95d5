"""Connected components of an undirected edge table.

Alternates two steps until no edge changes: every vertex hands the smallest id
it sees to its larger neighbours, then to its smaller ones. Edges thereby turn
into stars around each component's smallest id. The number of rounds grows with
the logarithm of the longest path, whatever the order of its ids, and there is
no limit on it. Each round is written to the session's shared checkpoint
folder; only a row count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import drop_work_dir, new_work_dir


def _share_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges (u, v) with u > v; the result has the same form and components."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    up = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = up.groupBy("u").agg(F.min("v").alias("m"))
    return up.join(least, "u") \
        .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                F.col("m").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex that is not the smallest of its component.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and edges with a NULL end are ignored. Vertices
    missing from the result are their own component.
    """
    spark = edges.sparkSession
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    state = edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before, folder = None, None
    while True:
        target = new_work_dir(spark, "components")
        state.write.parquet(target)
        if folder:
            drop_work_dir(spark, folder)
        folder = target
        state = spark.read.schema(state.schema).parquet(folder)
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return state.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
        state = _share_smallest(state)
