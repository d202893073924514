"""Closest stored texts against all pairs. Names are made up for the test."""
import random
import unicodedata

from groundwork.operators.similar_text import closest_texts


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _plain(text):
    return unicodedata.normalize("NFC", text).strip().lower()


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(3)
    stored = ["Kerkveld", " kerkveld", "Molenwijk", "Molenwyk", "Zé", "Zé", "🙂🙂ab", "", "a", "ab",
              "Station Noord", "Station Zuid", "aaaaaaa", "abababab"]
    entered = list(stored)
    for _ in range(150):
        text = list(rng.choice(stored))
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "É", "k", " ", "🙂"])
        entered.append("".join(text))
    want = set()
    for kind, names in (("one", stored), ("two", stored[:4])):
        for text in set(entered):
            d = {s: _edits(_plain(text), _plain(s)) for s in names}
            least = min(d.values())
            found = tuple(sorted(s for s in d if d[s] == least)) if least <= 2 else ()
            want.add((kind, text, least if least <= 2 else None, found))
    asked = spark.createDataFrame([(k, t) for k in ("one", "two") for t in [*entered, None]],
                                  "kind string, name string")
    known = spark.createDataFrame([("one", s) for s in [*stored, None]] + [("two", s) for s in stored[:4]],
                                  "kind string, name string")
    got = closest_texts(asked, known, "name", ["kind"])
    assert {(r.kind, r.name, r.distance, tuple(r.suggestions)) for r in got.collect()} == want
    assert got.count() == len(want)
    assert closest_texts(asked, known.limit(0), "name", ["kind"]).filter("distance is null").count() == len(want)
