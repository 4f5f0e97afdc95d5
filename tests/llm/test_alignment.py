import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from shelfscope.llm import alignment, jobs

FILES = alignment.read_vocabularies()
FIRST = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
FIRST.encode_special_tokens = True
SECOND = sentencepiece.SentencePieceProcessor(model_proto=FILES.pieces)
TEXTS = ["", None, "a", " ", "Don't stop", "the same text twice", "the same text twice", "<|endoftext|> and <s> are text",
         "日本語 😀 naïve Éé", "holds ▁ itself", "nul \x00 byte", "line\nline\r\n\ttab", "q" * 3000,
         " ".join(["unbelievable internationalisation"] * 200), "ⅷ½ é"]


def ends(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


def by_hand(text):
    """Ids of both, groups and links, straight from their definitions."""
    if not text:
        return [], [], [], []
    a = FIRST.encode(" " + text, add_special_tokens=False).ids
    b = SECOND.encode(text)
    letters = {c: i for i, c in enumerate(alignment.byte_characters())}
    bytes_a = [bytes(letters[c] for c in FIRST.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(SECOND.id_to_piece(i)[3:5], 16)]) if SECOND.is_byte(i)
               else SECOND.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], [], []
    end_a, end_b = ends(bytes_a), ends(bytes_b)
    groups, i, j = [], 0, 0
    for cut in sorted(set(end_a) & set(end_b)):
        x, y = end_a.index(cut) + 1, end_b.index(cut) + 1
        groups.append((a[i:x], b[j:y]))
        i, j = x, y
    links = [(a[end_a.index(e)], b[k]) for k, e in enumerate(end_b) if e in set(end_a)]
    return a, b, groups, links


def test_equals_alignment_by_hand(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    aligned = alignment.align_texts(docs, FILES)
    assert aligned.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]
    counts = alignment.count_links(aligned)
    got = {r.doc_id: r for r in alignment.rate_links(aligned, counts).collect()}
    want = [by_hand(t) for t in TEXTS]
    total = Counter(pair for w in want for pair in w[3])
    assert {(r.a, r.b): r.n for r in counts.collect()} == total
    most = defaultdict(int)
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    for i, (a, b, groups, links) in enumerate(want):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].groups) == (len(a), len(b), len(groups), text), TEXTS[i]
        assert (got[i].n_links, got[i].n_best, got[i].count_sum) == (
            len(links), sum(total[p] == most[p[1]] for p in links), sum(total[p] for p in links))
    assert not want[9][0]  # its own low line reads as a space
    assert alignment.align_texts(docs.limit(0), FILES).count() == 0


def test_pointers_reach_the_end_of_long_chains():
    # Tokens of two bytes against tokens of two bytes shifted by one: one group of 20,000 tokens.
    end_a, end_b = np.append(np.arange(2, 20_000, 2), 20_000), np.append(np.arange(1, 20_000, 2), 20_000)
    assert set(alignment.last_tokens(end_a, end_b).tolist()) == {len(end_b) - 1}


def test_linked_tokens_are_suffixes_of_each_other():
    """The number of different pairs has a bound that only depends on the vocabularies."""
    aligner = alignment.Aligner(FILES)
    a, b = set(aligner.bytes_a.to_pylist()), set(aligner.bytes_b.to_pylist())
    pairs = sum(t[k:] in b for t in a for k in range(len(t))) + sum(t[k:] in a for t in b for k in range(1, len(t)))
    assert pairs < 400_000


def test_job_returns_a_row_per_document(spark, small_dir):
    rows = jobs.aligned_tokens(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert rows.count() == docs.count() == rows.filter("n_links = n_groups and n_best <= n_links").count()
