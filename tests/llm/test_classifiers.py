import os
import random
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfscope.llm import jobs, language, quality


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = jobs.quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = scores.filter("held_out").join(labels, "doc_id")
    right, n, lost = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*"),
                              F.avg(F.when(F.col("quality") == 1, 1 - F.col("predicted")))).first()
    assert n > 1000 and right > 0.95 and lost < 0.03


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = jobs.document_languages(spark, folder).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = held.filter("lang is not null").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 2000 and right > 0.97


def test_odd_rows(spark):
    rows = [(1, None, "xx"), (2, "", "xx"), (3, "?! 12", None), (4, "é" * 100_000, "yy"), (None, "abcd efgh", "xx"),
            (5, "abcd efgh", "xx"), (5, "abcd efgh", "xx"), (6, "日本", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    filters = language.train(docs)
    got = [(r.doc_id, r.lang_pred) for r in language.identify(docs, filters).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "yy"), (None, "xx"), (5, "xx"), (5, "xx"), (6, "yy")] or \
        got[:7] == [(1, "und"), (2, "und"), (3, "und"), (4, "yy"), (None, "xx"), (5, "xx"), (5, "xx")]
    assert language.train(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score(docs, quality.train(docs, labels)).collect()
    assert [r.score for r in scored] == [0.5] * len(rows) and scored[0].lang == "xx"
    assert quality.score(docs.limit(0), quality.Rules(0.0)).count() == 0


def test_filters_of_many_languages_equal_exact_sets():
    # 150 made-up languages, each with an alphabet of its own.
    rng = random.Random(4)
    texts = {}
    for i in range(150):
        letters = rng.sample(string.ascii_lowercase, 6)
        texts[f"l{i:03}"] = [" ".join("".join(rng.choices(letters, k=5)) for _ in range(60)) for _ in range(4)]
    exact = {name: np.unique(np.concatenate([g for g, *_ in language._grams(pa.array(known[:3]))])) for name, known in texts.items()}
    filters = language.Filters(exact)
    assert len(filters.tables) == 3
    found, _ = filters.classify(pa.array([known[3] for known in texts.values()]))
    right = 0
    for (name, known), guess in zip(texts.items(), found, strict=True):
        own = np.concatenate([g for g, *_ in language._grams(pa.array(known[3:]))])
        shares = {other: np.isin(own, grams).sum() for other, grams in exact.items()}
        assert shares[guess] >= 0.9 * max(shares.values())
        right += guess == name
    assert right > 140


def test_compiled_rules_equal_their_direct_evaluation(spark):
    rng = np.random.default_rng(1)
    texts = ["", "A b. C d.", "x" * 50, "# 1 2 3 4", *("Word other, " * int(n) for n in rng.integers(1, 80, 60)),
             *("".join(rng.choice(list("ab C1#.\n"), 200)) for _ in range(200))]
    stats = quality._statistics(pa.array(texts))
    x = np.stack([stats.field(n).to_numpy() for n in quality.STATISTICS], axis=1)
    rules = quality.fit(x, (x[:, 0] > np.median(x[:, 0])).astype(float), per_tree=100)
    want = []
    for row in x:
        values = dict(zip(quality.STATISTICS, row, strict=True))
        total = rules.intercept + sum(w for rule, w in rules.weights.items() if all(
            (values[name] > bound) == above for name, above, bound in rule))
        want.append(1 / (1 + np.exp(-total)))
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r.score for r in quality.score(docs, rules).orderBy("id").collect()]
    assert rules.weights and np.allclose(got, want)
