import random

import pytest

from shelfscope.functions.components import connected_components


@pytest.mark.parametrize("order", ["falling", "random"])
def test_long_chains_are_one_component(spark, order):
    ids = [0, *range(299, 0, -1)]  # each round of plain label passing would move one step
    if order == "random":
        random.Random(1).shuffle(ids)
    edges = list(zip(ids, ids[1:])) + [(1000, 1001), (1001, 1000), (7, 7), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 300)} | {1001: 1000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
