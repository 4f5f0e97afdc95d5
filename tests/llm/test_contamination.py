import random
import re

from shelfscope.llm.contamination import find_leaks, remove_leaking


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def grams(text, size=5):
    w = words(text)
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}


def holds(text, item):
    """Whether a text holds enough of an item; one of under five words must stand there whole."""
    size = min(len(words(item)), 5)
    return size > 0 and len(grams(text, size) & grams(item, size)) * 100 >= 75 * len(grams(item, size))


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    word = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(word, k=rng.choice([5, 6, 9, 30, 60])))) for i in range(30)]
    items += [(30, None), (31, "too short"), (None, "a b c d e f"), (32, ""), (34, "w1, w2"), (35, "?!"), (36, "(Changed)"), (33, "A, b. c d e!"), (2, items[2][1])]
    docs = [(0, None), (1, ""), (2, "x A b--c\nd E y"), (3, "a " * 30_000), (4, " ".join(rng.choices(word, k=60_000))), (600, "It is too-short, W1 w2.")]
    for i in range(5, 200):
        text = rng.choices(word, k=rng.choice([3, 50, 300]))
        for _ in range(rng.choice([0, 1, 2])):
            leaked = rng.choice(items[:30])[1].split()
            for _ in range(rng.choice([0, 0, 1, 3])):
                leaked[rng.randrange(len(leaked))] = "changed"
            text[5:5] = leaked
        docs.append((i, " ".join(text)))
    docs += [(None, docs[20][1]), docs[30], (500, docs[30][1])]
    want = {(d, i) for d, t in docs for i, u in items
            if i is not None and holds(t, u)}
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as key")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(table, tests).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) and len(want) > 50
    left = remove_leaking(table, tests)
    assert left.columns == table.columns
    bad = {d for d, _ in want}
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(str(d) for d, _ in docs if d not in bad)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert remove_leaking(docs, none).count() == 1
    assert find_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
