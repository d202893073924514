"""Texts here are made up for the tests."""
import random

from groundwork.llm import near_duplicates as N


def _sets(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _brute_force(rows):
    sets, group = {i: _sets(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(
                        sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def _found(spark, rows, schema="doc_id long, text string"):
    out = N.near_duplicate_groups(spark.createDataFrame(rows, schema))
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out.collect()}


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 8)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "É two"),
            (6, "é two")]
    for group in range(6):
        base = [rng.choice(words) for _ in range(120)]
        for copy in range(12):
            own = list(base)
            for _ in range(copy % 7):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append((100 + group * 20 + copy, " ".join(own)))
    rows.append((900, rows[10][1]))
    assert _found(spark, rows) == _brute_force(rows)


def test_empty_table_and_other_columns(spark):
    assert _found(spark, []) == {}
    rows = [(7, "a b c d e f", "x", 1), (5, "a b c d e f", None, None)]
    schema = "doc_id long, text string, component_id string, node int"
    assert _found(spark, rows, schema) == {7: (2, 5, False), 5: (2, 5, True)}
    kept = N.keep_one_per_group(spark.createDataFrame(rows, schema))
    assert [tuple(r) for r in kept.collect()] == [rows[1]]
