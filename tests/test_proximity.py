"""Nearest features against all pairs, with ties, far-off rows and nothing to find."""
import random

from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators.proximity import nearest_features
from helpers import box, frame


def _sides(spark):
    rng = random.Random(4)
    left = [(i, box(x := rng.randint(0, 300), y := rng.randint(0, 300), x + 9, y + 5))
            for i in range(60)] + [(60, box(90_000, 5, 90_010, 9)), (61, box(0, 0, 400, 400))]
    right = [(i // 2, box(x := rng.randint(0, 300), y := rng.randint(0, 300), x + 4, y + 4))
             for i in range(50)]
    right += [(99, "LINESTRING(310 0,310 90)"), (3, box(-50, 0, -40, 9)), (2, box(-50, 0, -40, 9)),
              (7, None), (8, "POLYGON EMPTY")]
    return (frame(spark, left, "l long, a string", ["a"]),
            frame(spark, right, "r long, b string", ["b"]))


def test_nearest_equals_all_pairs(spark):
    left, right = _sides(spark)
    pairs = [tuple(p) for p in left.crossJoin(right).select(
        "l", "r", G.distance("a", "b").alias("d")).filter("d is not null").collect()]
    want = []
    for i in range(62):
        least = min(d for l, _, d in pairs if l == i)
        want.append((i, least, min(r for l, r, d in pairs if l == i and d <= least + 1e-6)))
    got = nearest_features(left, right, "l", "r", "a", "b", reach=3.0)
    assert sorted(map(tuple, got.select("l", "distance", "r").collect())) == want


def test_nothing_to_find(spark):
    left, right = _sides(spark)
    assert nearest_features(left, right.filter(F.lit(False)), "l", "r", "a", "b").count() == 0
    assert nearest_features(left.filter(F.lit(False)), right, "l", "r", "a", "b").count() == 0
