"""Importance resampling against a plain recount with zlib and re. Texts are made up for the tests."""
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from groundwork.llm import importance as I

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) for n in range(1, longest + 1)
                        for i in range(len(words) - n + 1)]


def _brute_force(docs, target, share, least, longest, buckets, seed):
    def counts(texts):
        found = [0] * buckets
        for text in texts:
            for crc in _features(text, longest)[1]:
                found[crc % buckets] += 1
        return found

    s, t = counts(x for _, x in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets))))
            for a, b in zip(s, t, strict=True)]
    rows, order = {}, []
    for doc, text in docs:
        words, found = _features(text, longest)
        weight = sum(gain[c % buckets] for c in found) // max(1, len(found))
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc] = (len(found), weight, score)
        if words >= least:
            order.append((-score, doc))
    drawn = sorted(order)[:len(order) * share // 100]
    ranks = {doc: k for k, (_, doc) in enumerate(drawn, 1)}
    return sorted((doc, *r, ranks.get(doc)) for doc, r in rows.items())


def test_checksums_of_overlapping_and_long_spans():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts = np.array([0, 0, 3, 7, 100, 100, 4999, 10])
    ends = np.array([1, 5000, 259, 264, 612, 613, 5000, 4000])
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    assert I.span_crcs(data, starts, ends).tolist() == want


@pytest.mark.parametrize(("longest", "share"), [(1, 10), (3, 40)])
def test_scores_and_ranks_equal_a_plain_recount(spark, longest, share):
    rng = random.Random(longest)
    pool = ["The", "sewer", "Straße", "42", "x" * 700, "it's", "日本語", "ÉTÉ", "plan_b", "\x00", "…"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=rng.randint(0, 40))))
            for i in range(300)] + [(300, None), (301, ""), (302, "--- !"), (303, "end"), (304, "end")]
    target = [rng.choice(pool) + " sewer plan" for _ in range(30)] + [None, ""]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, weight string")
    found = I.resample(df.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                       share, 5, longest, 50, 7)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == _brute_force(docs, target, share, 5, longest, 50, 7)


def test_empty_tables_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    assert I.resample(none, none).count() == 0
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")]
    found = I.resample(spark.createDataFrame(rows, schema), none, 100, 1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert len({r["score"] for r in found if r["doc_id"] == 1}) == 1
