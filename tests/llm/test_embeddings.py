import numpy as np
import pytest

from shelfscope.llm import embeddings


def expected(rows, least=0.95):
    ok = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v
          and np.all(np.isfinite(v)) and np.any(v)]
    links, root = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(ok):
        for j, b in ok[:k]:
            if len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                links[i] += 1
                links[j] += 1
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (links[i], find(i)) for i, _ in rows}


@pytest.mark.parametrize("block, kind", [(2000, "double"), (20, "double"), (2000, "float")])
def test_equals_all_pairs(spark, monkeypatch, block, kind):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 32))
    rows = [(i, (centres[rng.integers(12)] + rng.standard_normal(32) * rng.choice([.01, .1, .2])).tolist())
            for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(50)]  # one vector many times
    rows += [(2000, None), (2001, []), (2002, [0.0] * 32), (2003, [None, *rows[3][1][1:]]), (2004, [float("nan")] * 32),
             (2005, [float("inf"), *rows[3][1][1:]]), (2006, rows[3][1][:16]), (2007, [1.0]), (2008, [2.0]), (2009, [-1.0]),
             (2010, [x * 1e-150 for x in rows[3][1]]), (None, rows[3][1])]
    if kind == "float":
        rows = [(i, v and [x and float(np.float32(x)) for x in v]) for i, v in rows]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").selectExpr("*", "1 as copies")
    got = embeddings.link_embeddings(table).collect()
    want = expected(rows)
    wrong = [r for r in got if r.vec_id is not None and (r.n_links, r.component_id) != want[r.vec_id]]
    assert len(got) == len(rows) and len(wrong) <= 4  # pairs close to the threshold may be missed, rarely
    assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)


def test_empty_table(spark):
    assert embeddings.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
