"""Streaming jobs: results after a stop and a restart equal the batch results."""

import datetime as dt
import os

import pytest
from shelfscope.schemas import REVIEW
from shelfscope.streaming import reviews as ST


def _deliver(folder, i, target):
    src = folder / f"staging-{i}"
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(src / f, target / f"part-{i}.parquet")


def _run_twice(spark, folder, tmp_path, start):
    incoming = tmp_path / "incoming"
    for i in (0, 1):
        _deliver(folder, i, incoming)
    stream = ST.review_stream(spark, str(incoming), max_files_per_trigger=1)
    start(stream).awaitTermination()
    for i in (2, 3):
        _deliver(folder, i, incoming)
    stream = ST.review_stream(spark, str(incoming), max_files_per_trigger=1)
    start(stream).awaitTermination()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_is_taken_while_rows_still_arrive(spark, tmp_path):
    day = dt.date(2004, 4, 15)
    incoming, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rating in (5, 4, None, 1):
        spark.createDataFrame([("A", "C", day, rating, 0, 0)], REVIEW).coalesce(1).write.mode("append").parquet(incoming)
    ST.start_daily_avg_rating(ST.review_stream(spark, incoming, 1), out, str(tmp_path / "checkpoint"),
                              compact_every=3).awaitTermination()
    assert [d for d in os.listdir(f"{out}_snapshots") if d.startswith("upto")] == ["upto=2"]
    assert os.path.isdir(f"{out}/batch_id=3")
    row = ST.daily_avg_rating_table(spark, out).collect()
    assert [(r.asin, str(r.avg_rating), r.n_reviews) for r in row] == [("A", "3.33", 4)]
