import random
import re
from collections import Counter

import pytest

from shelfscope.llm.substrings import remove_repeated_passages

pytestmark = pytest.mark.usefixtures("small_groups")


def expected(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if count[tuple(w[i:i + size])] > 1:
                gone[i:i + size] = [True] * size
        out.append([x for x, g in zip(w, gone, strict=True) if not g])
    return words, out


def test_equals_a_count_of_all_windows(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "Ä", "c d", "x" * 50, "B"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", "\n", "\t ", "  "])
                     for _ in range(rng.choice([0, 1, 4, 5, 9, 40]))) for _ in range(120)]
    texts += [None, "", " ", "a", "a b a b a b a b a b a b", texts[7], texts[7], "long " + "w" * 200_000,
              " ".join(str(i) for i in range(60_000)), " ".join(str(i) for i in range(30_000, 30_100))]
    rows = [(i, t, i % 3) for i, t in enumerate(texts)] + [(None, "q r s t u v", 1), (None, "q r s t u v", 1)]
    got = {(r.doc_id, r.n_removed): r for r in remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string, grp int"), size=5).collect()}
    words, kept = expected([r[1] for r in rows], 5)
    by_id = {k[0]: r for k, r in got.items()}
    for (doc_id, text, grp), w, k in zip(rows, words, kept, strict=True):
        row = by_id[doc_id]
        assert (row.n_words, row.n_removed, row.grp) == (len(w), len(w) - len(k), grp)
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text or "") == k
        assert (row.text is None) == (text is None)
        assert sum(s.end - s.start for s in row.removed_spans) == row.n_removed


def test_empty_table(spark):
    out = remove_repeated_passages(spark.createDataFrame([], "text string, n_words int"))
    assert out.columns == ["text", "n_words", "n_removed", "removed_spans"]
    assert out.count() == 0
