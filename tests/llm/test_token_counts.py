"""Texts here are made up for the tests."""
import os
import random

import pytest
from groundwork.llm import token_counts as T
from tokenizers import Tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], T.TOKENIZER)
ODD = ["", " ", "it's we'll don't", "A<|endoftext|>b <|startoftext|>", "ﬁ Å é ΑΣ ΣΑΣ. İx ß",
       "a b c\x1cd\x85e", "x1234 5,6.7 ..., !!", "日本語テスト 🙂🙂 a\tb\r\nc", "Éàü. ŸÿÐ×÷ ªº µ",
       "the, The. THE., .the"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def _plain(library, text):
    return len(library.encode(text, add_special_tokens=False).ids)


def test_counts_equal_the_library(spark, library):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None])] + [(0, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, T.token_counts(df, PATH, 5).collect()))
    want = sorted((i, len((t or "").encode()), n := _plain(library, t or ""), n > 5) for i, t, _ in rows)
    assert found == want
    assert T.token_counts(df.limit(0), PATH).count() == 0


@pytest.mark.parametrize("gap", [" ", "\n", "", "      "])
def test_chunks_are_spliced_exactly(library, gap):
    rng = random.Random(len(gap))
    words = ["the", "Ration", "it's", "1234", "émotion,", "xqzj", "...", "🙂"]
    text = gap.join(rng.choice(words) for _ in range(3000))
    assert T.count_huge(library, text, 400, 20) == _plain(library, text)
    assert T.count_huge(library, "a" * 3000 + gap + text, 300, 10) == _plain(
        library, "a" * 3000 + gap + text)
