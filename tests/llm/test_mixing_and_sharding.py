"""Rows here are made up for the tests."""
import math
from collections import Counter

from groundwork.llm import mixing as M
from groundwork.llm import sharding as S
from pyspark.sql import functions as F


def test_copies_follow_the_poisson_distribution(spark):
    df = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                   F.when(F.col("id") % 4 > 0, "big").alias("source"),
                                   F.lit(1).alias("rate"))
    out = M.mix_sources(df, {"big": 1.0})
    assert out.columns == df.columns
    assert out.filter("source is null").count() == 0
    times = Counter(Counter(r.doc_id for r in out.select("doc_id").collect()).values())
    rate = 4 / 3
    for k in (1, 2, 3):
        want = 15000 * math.exp(-rate) * rate**k / math.factorial(k)
        assert abs(times[k] - want) < 5 * math.sqrt(want)
    even = M.mixing_rates(df).collect()
    assert abs(sum(r.share for r in even) - 1) < 1e-9
    assert M.mix_sources(df.limit(0)).count() == 0


def test_matrix_keeps_both_margins_and_spreads_like_random_dealing(spark):
    sizes = spark.createDataFrame([(i, 40 + i) for i in range(200)], "part int, n long")
    rows = [r.upto for r in S.communication_matrix(sizes, 4, 3).orderBy("part").collect()]
    sent = [[b - a for a, b in zip([0, *u], u)] for u in rows]
    assert [sum(x) for x in sent] == [40 + i for i in range(200)]
    total = sum(40 + i for i in range(200))
    assert sorted(sum(x[j] for x in sent) for j in range(4)) == sorted(
        total // 4 + (j < total % 4) for j in range(4))
    scores = [(x[0] - (40 + i) / 4) ** 2 / ((40 + i) * 3 / 16) for i, x in enumerate(sent)]
    assert 0.7 < sum(scores) / 200 < 1.35


def test_shards_are_gapless_and_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(S, "PARTITION_ROWS", 100)
    rows = [(i, "x", None) for i in range(1001)] + [(None, "x", 1), (None, "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, shard string, part int")
    out = S.random_shards(df, 7).collect()
    assert Counter((r[0], r[1], r[2]) for r in out) == Counter(rows)
    slots = [sorted(r[4] for r in out if r[3] == s) for s in range(7)]
    assert all(x == list(range(len(x))) and len(x) in (143, 144) for x in slots)
    assert S.random_shards(df.limit(0)).count() == 0
