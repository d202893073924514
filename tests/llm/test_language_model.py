"""Language-model scores against a plain recount of words and pairs. Texts are made up for the tests."""
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from groundwork.llm import language_model as L
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def _texts(n):
    """Sentences that follow a simple grammar, so that the word before tells a lot."""
    rng = random.Random(n)
    after = {w: rng.sample(range(60), 3) for w in range(60)}
    out = []
    for _ in range(n):
        w, words = rng.randrange(60), []
        for _ in range(rng.randint(3, 30)):
            words.append(rng.choice([f"Word{w}", f"word{w}"]) if rng.random() < 0.97
                         else f"rare{rng.randrange(10**6)}")
            w = rng.choice(after[w])
        out.append(" ".join(words))
    return [*out, None, "", " \t\n", "once upon", "x" * 5000]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, t, i % 4 != 1, 0.5) for i, t in enumerate(_texts(800))]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double")
    found = L.score_texts(df.repartition(4), F.col("learn"), 3000).collect()
    return rows, {r["doc_id"]: r for r in found}, len(found)


def test_counts_and_base_scores_equal_a_plain_recount(scored):
    rows, found, n = scored
    assert n == len(rows)
    seen = Counter(t for _, text, learn, _ in rows if learn for t in _tokens(text))
    total = sum(seen.values())
    for i, text, _, _ in rows:
        tokens = _tokens(text)
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in tokens)
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(tokens), sum(seen[t] > 0 for t in tokens), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)


def test_held_out_texts_are_more_likely_than_by_word_frequency(scored):
    rows, found, _ = scored
    held_out = [found[i] for i, _, learn, _ in rows if not learn]
    words = sum(r["n_tokens"] for r in held_out)
    gain = (sum(r["score"] for r in held_out) - sum(r["base_score"] for r in held_out)) / words
    assert gain > 0.5


def test_every_estimate_adds_up_to_one_over_the_vocabulary():
    own, pair = np.array([5, 3, 2, 0]), np.array([3, 1, 0, 0])  # three known words, one unseen
    assert np.allclose(L.estimates(pair, np.full(4, 4), own, 10, 3).sum(axis=0), 1)


def test_packed_counts_keep_small_numbers_and_three_digits_of_large_ones():
    counts = np.array([0, 1, 5, 7, 8, 9, 1023, 2**40 + 1])
    want = [0, 1, 5, 7, 8, 8, 896, 2**40]
    packed = L.pack_counts((counts, counts[::-1], counts))
    assert [c.tolist() for c in L.unpack_counts(packed)] == [want, want[::-1], want]


def test_weights_follow_the_estimate_that_predicts_held_out_tokens():
    good = np.array([[0.9, 0.1, 0.01], [0.001, 0.1, 0.01]])
    p = np.concatenate([np.tile(good[0], (500, 1)), np.tile(good[1], (500, 1))])
    ranges = np.repeat([5, 2], 500)
    w = L.learn_weights(p, ranges, np.ones(1000, np.int64))
    assert w[5, 0] > 0.95 and w[2, 1] > 0.95
    assert np.allclose(w.sum(axis=1), 1) and w[0, 0] == 0


def test_nothing_to_learn_from_and_empty_table(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    assert L.score_texts(none, F.lit(True)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], schema)
    found = L.score_texts(rows, F.lit(False)).collect()
    assert [r["score"] for r in found] == [0.0, 0.0, 0.0]
    assert {r["base_score"] for r in found} == {0.0}
