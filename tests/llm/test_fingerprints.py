"""Texts here are made up for the tests."""
import random

from groundwork.llm import fingerprints as P
from pyspark.sql import functions as F


def _brute_force(grams):
    """Places chosen from a list of gram hashes."""
    places = []
    for i in range(bool(grams) and max(1, len(grams) - P.WINDOW + 1)):
        window = grams[i:i + P.WINDOW]
        place = i + max(k for k, g in enumerate(window) if g == min(window))
        if place not in places:
            places.append(place)
    return places


def test_chosen_places_and_match_guarantee(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "one two", "a b c", " ".join(["la"] * 40)]
    texts += [" ".join(rng.choice("abcd") for _ in range(n)) for n in (7, 30, 200)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = df.select("text", P.chosen_positions(P.winnow(F.col("text"))).alias("c")).collect()
    words = [(t or "").split() for t in texts]
    runs = sorted({tuple(w[i:i + 3]) for w in words for i in range(max(1, len(w) - 2)) if w})
    codes = spark.createDataFrame([(list(r),) for r in runs], "w array<string>").select(
        "w", F.xxhash64(*[F.get(F.transform("w", lambda x: F.xxhash64(x)), F.lit(k))
                          for k in range(3)]).alias("h"))
    code = {tuple(r.w): (r.h % 2**64) >> 24 for r in codes.collect()}
    for own, row in zip(words, rows):
        grams = [code[tuple(own[i:i + 3])] for i in range(max(1, len(own) - 2))] if own else []
        assert [c.place for c in row.c] == _brute_force(grams)
        assert [c.hash for c in row.c] == [grams[c.place] for c in row.c]


def test_likeness(spark):
    a = "the quick brown fox jumps over the lazy dog near the old river bank today"
    df = spark.createDataFrame([(a, "xx yy zz ww " + a), (a, "q r s t u v"), ("", None)], "a string, b string")
    f = {c: P.chosen_hashes(P.winnow(F.col(c))) for c in "ab"}
    near = [r[0] for r in df.select(P.likeness(f["a"], f["b"])).collect()]
    assert near[0] > 0.5 and near[1:] == [0.0, 1.0]


def test_texts_without_blanks(spark):
    rng = random.Random(3)
    for first, last in ((0x4E00, 0x9FFF), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x20000, 0x2A6D0)):
        a, b = ("".join(chr(rng.randint(first, last)) for _ in range(90)) for _ in range(2))
        df = spark.createDataFrame([(a, a[:60] + b[:30]), (a, b)], "a string, b string")
        f = {c: P.chosen_hashes(P.winnow(F.col(c))) for c in "ab"}
        near = [r[0] for r in df.select(P.likeness(f["a"], f["b"])).collect()]
        assert 0.3 < near[0] < 0.8 and near[1] < 0.1
