import random
import re

from shelfscope.llm.urls import judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"), ("allow", "a.com/de/x/"), ("block", "a.com/de/x/y")]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0])
        path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = []
    for verdict, rule in RULES:
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((h.count("."), len(p), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_equals_a_check_of_every_rule(spark):
    rng = random.Random(1)
    urls = [None, "", "x", "http://", "http://org", "http://org/", "http://ORG?x", "a://b://c/d", "http://xorg/",
            "http://example.org/en/12/3#y", "http://example.org:80/es/", "http://É.org/\n/es", "http://.org/",
            "http://org/" + "a/" * 50_000]
    urls += ["http://" + ".".join(rng.choices(["a", "example", "www"], k=rng.randint(0, 3)) + [rng.choice(["org", "com"])])
             + "".join("/" + rng.choice(["de", "fr", "es", "en", "1", "12", "x", "y", "yz", ""]) for _ in range(rng.randint(0, 4)))
             for _ in range(400)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "host long, url string"), RULES).collect()
    assert sorted(map(repr, (tuple(r)[1:] for r in got))) == sorted(map(repr, map(expected, urls)))
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
