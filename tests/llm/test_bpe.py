import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscope.llm import bpe

SOURCE = bpe.read_vocabulary()
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
VOCABULARY = bpe.Vocabulary(SOURCE)
ODD = ["", " ", "aaaaaaa aaa", "Don't we'll 1234 x²", "É é ΣΑΣ ΑΣ İI", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
       "a\x1cb\x1f c\x85d　e​f", "日本語 テキスト 😀😀!!?", "x" * 5000, "\n\t\r\x0b", "the" * 900]


def check(texts):
    got = bpe.Encoder(VOCABULARY).encode(texts)
    for text, ids, want in zip(texts, got, LIBRARY.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text[:50]
        assert bpe.decode(ids, VOCABULARY.tokens) == LIBRARY.decode(want.ids, skip_special_tokens=False)


def test_odd_texts_equal_the_library():
    check(ODD)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x24FF, exclude_categories=["Cs", "Cn"])), max_size=4))
def test_any_text_equals_the_library(texts):
    check(texts)


def test_random_words_equal_the_library():
    rng = random.Random(3)
    check([" ".join("".join(rng.choice("aehinorst") for _ in range(rng.randint(1, 14))) for _ in range(300))
           for _ in range(40)])


def test_round_trip_in_spark(spark):
    rows = [(i, t, i) for i, t in enumerate([*ODD, None, ODD[3], ODD[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    ids = bpe.encode_texts(docs, SOURCE)
    assert ids.columns == ["doc_id", "token_ids"]
    back = {r.doc_id: r.text for r in bpe.decode_texts(ids, SOURCE).collect()}
    assert back == {i: LIBRARY.decode(LIBRARY.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False)
                    for i, t, _ in rows}
    assert bpe.encode_texts(docs.limit(0), SOURCE).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises((ValueError, KeyError, TypeError)):
        bpe.Vocabulary(bpe.read_vocabulary(name="byte_bpe_50k.json"))
