"""Vectors here are made up for the tests."""
import numpy as np
from groundwork.llm import nearest as N
from pyspark.sql import functions as F


def _exact(ids, x, q, k=10):
    d = np.sqrt(((x - x[ids.index(q)])**2).sum(axis=1))
    return sorted((float(a), i) for a, i in zip(d, ids) if i != q)[:k]


def test_small_tables_are_exact_and_bad_vectors_left_out(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-2, 3, size=(60, 3)).astype(float)
    x[(x == 0).all(axis=1)] = 1
    rows = [(i, v.tolist(), "l") for i, v in enumerate(x)]
    bad = [(100, None, "l"), (200, [0.0] * 3, "l"), (300, [None, 1.0, 1.0], "l"),
           (400, [float("nan"), 1.0, 1.0], "l"), (500, [float("inf"), 1.0, 1.0], "l"),
           (600, [1.0], "l")]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, rank string")
    out = N.nearest_neighbours(df, df.filter("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()
    for q in range(0, 60, 10):
        assert [(r.score, r.vec_id) for r in out if r.query_id == q] == _exact(list(range(60)), x, q)
    assert {r.query_id for r in out} == set(range(0, 60, 10))
    assert N.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_recall_with_partitions(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 200)
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] * 2 + rng.normal(size=(3000, 16)))
    x = x.astype(np.float32).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                               "vec_id long, embedding array<float>")
    out = N.nearest_neighbours(df, df.filter(F.col("vec_id") % 50 == 0)).collect()
    hits = sum(len({r.vec_id for r in out if r.query_id == q}
                   & {i for _, i in _exact(list(range(3000)), x, q)}) for q in range(0, 3000, 50))
    assert len(out) == 600 and hits >= 0.9 * 600
