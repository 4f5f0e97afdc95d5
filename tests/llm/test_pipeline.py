import os

import corpus_pipeline
from shelfscope.llm import quality


def test_whole_pipeline(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    assert set(out.columns) == {"doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"}
    assert docs.count() / 2 < out.count() < docs.count()


def test_stages_keep_columns_and_odd_rows(spark, monkeypatch, small_dir):
    monkeypatch.setattr(quality, "train", lambda *_: quality.Rules(1.0))
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (None, None, None), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "score"]
    assert sorted((r.doc_id or 0, r.text, r.score) for r in docs.collect()) == [
        (0, None, None), (1, "a b c d e f", "x"), (3, "", "z")]
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0


def test_rows_of_one_id_are_judged_by_their_texts(spark, small_dir):
    a, b = "one two three four five six seven eight", "nothing at all like the other texts of this table"
    rows = [(1, a, "x"), (1, b, "y"), (None, b, "z"), (None, a, "z"), (2, b + " here", "z"), (3, "entirely different words", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, small_dir)
    assert kept.columns == docs.columns
    texts = sorted(r.text for r in kept.collect())
    assert len(texts) == 3 and texts[0] == "entirely different words" and texts[2] == a
