import random

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import exchange, suffixes
from shelfscope.llm.suffixes import remove_earlier_strings

pytestmark = pytest.mark.usefixtures("small_groups")


def expected(rows, size):
    seen, out = set(), {}
    for i, t in sorted(rows):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - size + 1):
            piece = data[k:k + size]
            if piece in seen:
                gone[k:k + size] = True
            seen.add(piece)
        spans = int(np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        out[i] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 3])
def test_equals_a_search_of_all_strings(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    rng = random.Random(6)
    pieces = ["".join(rng.choice("abé ") for _ in range(rng.choice([20, 90, 120, 300]))) for _ in range(40)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 3000, "ab" * 2000, "日本" * 80]
    for _ in range(150):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 6)))
        if rng.random() < .5:
            k = rng.randrange(len(text))
            text = text[:k] + "#" + text[k:]
        texts.append(text)
    texts += [texts[20]] * 5
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as grp", "2 as tie")
    got = remove_earlier_strings(table).collect()
    want = expected(rows, 100)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_repeated_rows_and_empty_table(spark):
    text = "".join(map(str, range(200)))
    table = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.n_removed) for r in remove_earlier_strings(table).collect())
    assert got == [(1, 0), (1, len(text)), (9, len(text))]
    assert remove_earlier_strings(table.limit(0)).count() == 0


def test_common_line_is_not_sorted_as_one():
    rng = random.Random(3)
    line = "All rights reserved, wherever you are. "
    groups = []
    for g in range(2):
        texts = ["".join(rng.choices("abcdefgh", k=90)) + line + "".join(rng.choices("abcdefgh", k=90)) for _ in range(300)]
        groups.append(pa.table({"id": pa.array(range(g, 600, 2)), "tie": pa.array([0] * 300), "text": texts}))
    asked = pa.concat_tables([suffixes._ask(suffixes._Group(t, 100), g, 1) for g, t in enumerate(groups)])
    answer = suffixes._judge(asked, 50)
    windows = pa.concat_tables([suffixes._ask_windows(t, answer.slice(g, 1), g, 1, 100) for g, t in enumerate(groups)])
    shared = exchange._answer(windows)
    shared = shared.set_column(1, "bucket", pa.array([1, 1], pa.int32()))
    for g, t in enumerate(groups):
        both = pa.concat_tables([answer.slice(g, 1), shared.slice(g, 1)])
        sent = suffixes._send(suffixes._Group(t, 100), both, g, 1, 100)
        assert sum(len(h) for h in sent.column("heads").to_pylist()) < 50 * suffixes._HEAD.itemsize
