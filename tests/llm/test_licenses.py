import re

from shelfscope.llm import jobs, licenses

PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted(
        (label, i) for label, phrase in PHRASES for i in range(len(words))
        if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_equal_a_scan(spark):
    texts = ["", None, "...", "CC-BY", "cc by cc by cc  by", "general general public license, general public licenses",
             "All rights reserved." * 3, "all rights", "xall rights reserved", "é cc by é", "ccby cc by4",
             "word " * 100_000 + "(All) [rights] reserved", "general public\nlicense all rights reserved cc_by"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, texts[4], 1), (4, "cc by", 1), (None, "cc by", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = [(r.doc_id, r.n_words, sorted((s.label, s["first"]) for s in r.spans)) for r in licenses.find_phrases(docs, PHRASES).collect()]
    assert sorted(got, key=str) == sorted([(i, *by_hand(t)) for i, t, _ in rows], key=str)
    assert licenses.find_phrases(docs.limit(0), PHRASES).count() == 0


def test_changed_notice_is_one_span(spark):
    notice = licenses.NOTICES[1][1].split()
    added = [*notice[:12], "very", *notice[12:]]          # a word more: two neighbouring diagonals
    half = notice[:14]
    shuffled = sorted(notice)
    docs = spark.createDataFrame([(i, "before it " + " ".join(w) + " after") for i, w in enumerate(
        [notice, added, half, shuffled, notice + ["and", "then"] + notice])], "doc_id int, text string")
    got = {r.doc_id: [(s.label, s["first"], s["last"], round(s.share, 2)) for s in r.spans]
           for r in licenses.find_phrases(docs, licenses.NOTICES).collect()}
    n = len(notice)
    assert got[0] == [("mit", 2, n + 1, 1.0)]
    assert [s[:3] for s in got[1]] == [("mit", 2, n + 2)] and 0.75 <= got[1][0][3] < 1
    assert got[2] == got[3] == []
    assert got[4] == [("mit", 2, n + 1, 1.0), ("mit", n + 4, 2 * n + 3, 1.0)]


def test_job_finds_all_phrases_and_more_labels(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = jobs.license_notices(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, base = by_hand(texts[r.doc_id])
        starts = [i for _, i in base]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            n, len(base), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for label, _ in base}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert (r.score > 0) == bool(r.labels)
    assert any("mit" in r.labels for r in rows)
