import hashlib

from shelfscope.llm import warc


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_PER_BLOCK", 7)
    page = "<html>é\r\n\r\nWARC/1.1</html>" * 9
    rows = [(i, f"http://h{i % 5}.Example.com/{i}?q", f"{page}{i % 30}") for i in range(60)]
    rows += [(100, None, page), (101, "no host", None), (102, "http://a/\n\tb", ""), (103, "http://a/", "short"),
             (104, "http://a/", "short"), (105, "http://b/", "x" * 3_000_000), (None, "http://n/", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as first")
    directory, folder = warc.archive_pages(pages)
    assert directory.count() > 3
    got = {r.page_id: r for r in warc.read_archives(directory, folder).collect()}
    first = {}
    for i, _, html in rows:
        body = (html or "").encode()
        earlier = first.setdefault(body, i) if len(body) >= 100 and i is not None else i
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if earlier == i else ("revisit", earlier))
        assert r.payload == (body if earlier == i else None)
    assert len(got) == len(rows)
    found = warc.look_up(directory, folder, ["http://h3.example.com/8?q", "http://a/", "http://none/"]).collect()
    assert sorted(r.page_id for r in found) == [8, 103, 104]


def test_empty_table(spark):
    directory, folder = warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_archives(directory, folder).count() == 0
    assert warc.look_up(directory, folder, ["http://a/"]).count() == 0
