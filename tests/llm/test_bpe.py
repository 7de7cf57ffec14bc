import os
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trellis.llm.bpe import WordBpe, encode_texts, merge_pairs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def coder():
    with open(FILE, encoding="utf-8") as file:
        return WordBpe(file.read())


def same(coder, library, text):
    packed, decoded = coder.encode([text])[0]
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed, "<u4").tolist() == expected
    assert decoded == library.decode(expected, skip_special_tokens=False)


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text=st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_any_text(coder, library, text):
    same(coder, library, text)


@pytest.mark.parametrize(
    "text",
    ["", "   \n", "Hello, World's end!! 123", "ΟΔΟΣ ΣΑΣ", "İstanbul", "été ́x", "a<|endoftext|>b <|startoftext|>", "a\x1cb \x1f c", "x y z​q", "日本語 текст 🎉🎉", "don't we'll I'D"],
)
def test_special_cases(coder, library, text):
    same(coder, library, text)


def test_long_piece(coder, library):
    rng = random.Random(1)
    same(coder, library, "".join(rng.choices("abcdeinrst", k=30_000)) + " end")


def test_merges_follow_rank_then_place():
    merges = {(1, 1): (0, 2), (2, 1): (1, 3)}
    assert merge_pairs([1, 1, 1], merges) == [3]
    assert merge_pairs([1] * 5, merges) == [2, 3]
    assert merge_pairs([7], merges) == [7]


def test_table(spark, library):
    rows = [(1, "The same text", "x"), (1, "The same text", "x"), (2, None, "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted((r.doc_id, len(r.ids) // 4, r.decoded) for r in encode_texts(docs, FILE).collect())
    assert got == [(1, 3, "the</w> same</w> text</w>")] * 2 + [(2, 0, ""), (3, 0, "")]
    assert encode_texts(docs.limit(0), FILE).count() == 0
