"""Catalog storage: schema checks, raising on bad rows, atomic full refresh, extended catalogs."""

import os

import pytest
from shelfscope.sources.dump import read_dump_text
from shelfscope.sources.export import export_dump


def rows_of(catalog):
    return {name: sorted(map(str, catalog[name].collect())) for name in catalog}


def test_lines_of_text_files_are_numbered_without_a_shuffle_of_lines(spark, tmp_path):
    spark.createDataFrame([(f"line {i}",) for i in range(100)], "value string").repartition(3).write.text(str(tmp_path / "text"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = read_dump_text(spark, str(tmp_path / "text"))
        assert numbered.count() == 100
        plan = numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
