import random
import re

import pytest

from shelfscope.llm import jaccard

pytestmark = pytest.mark.usefixtures("small_groups")


def expected(rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def texts(rng):
    families = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.choice([3, 6, 30, 80]))]
                for _ in range(25)]
    shared = "this passage stands in a third of all documents and links none of them".split()
    out = [None, "", "  ", "One two", "one TWO", "one", "É two", "é two", "x" * 300_000,
           " ".join(map(str, range(30_000))), " ".join(map(str, range(1000, 30_000)))]
    for _ in range(260):
        words = list(rng.choice(families))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = str(rng.randrange(9))
        out.append(" ".join(words + (shared if rng.random() < .3 else [])))
    return list(enumerate(out))


def test_equals_all_pairs(spark, monkeypatch):
    for seed, block in ((1, 2000), (2, 7)):
        monkeypatch.setattr(jaccard, "BLOCK", block)
        rows = texts(random.Random(seed))
        got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)
        assert len(got) == len(rows)


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (5, "A b c d e f"), (None, None)]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "id long, text string"), "id").collect()
    assert sorted((r.id or 0, r.n_shingles, r.component_id or 0) for r in got) == \
        [(0, 0, 0), (0, 2, 0), (3, 2, 3), (3, 2, 3), (5, 2, 3)]
    none = jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert none.count() == 0
