"""Overlaps and gaps against a count of unit squares. The parcels are made up for the test."""
import random

import pytest

from groundwork.operators.coverage import coverage_faults
from helpers import box, frame


def _flood(cells):
    """Groups of unit squares connected by edges."""
    left, groups = set(cells), []
    while left:
        todo, group = [left.pop()], set()
        while todo:
            x, y = todo.pop()
            group.add((x, y))
            for n in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if n in left:
                    left.remove(n)
                    todo.append(n)
        groups.append(group)
    return groups


def _brute_force(parcels, size):
    cover = {(x, y): [] for x in range(-1, size + 1) for y in range(-1, size + 1)}
    for key, squares in parcels:
        for c in squares:
            cover[c].append(key)
    out = []
    for kind, cells in (("overlap", [c for c, k in cover.items() if len(k) > 1]),
                        ("gap", [c for c, k in cover.items() if not k])):
        for group in _flood(cells):
            if kind == "gap" and (-1, -1) in group:
                continue
            around = group if kind == "overlap" else {
                n for x, y in group for n in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1))}
            keys = sorted({k for c in around for k in cover[c] if k})
            xs, ys = [x for x, _ in group], [y for _, y in group]
            out.append((kind, float(len(group)), min(xs), min(ys), max(xs) + 1, max(ys) + 1, tuple(keys)))
    return sorted(out)


@pytest.mark.parametrize("cell", [5.0, 7.3, 100.0])
def test_faults_equal_a_count_of_squares(spark, cell):
    rng, size = random.Random(8), 30
    rows, squares = [], []

    def add(key, a, b, c, d):
        rows.append((key, box(a, b, c, d)))
        squares.append((key, {(x, y) for x in range(a, c) for y in range(b, d)}))

    # A fence encloses land wider than several cells.
    for k, side in enumerate(((0, 0, 30, 1), (0, 29, 30, 30), (0, 1, 1, 29), (29, 1, 30, 29))):
        add(f"fence{k}", *side)
    for k in range(22):
        a, b = rng.randint(1, 25), rng.randint(1, 25)
        add(rng.choice([f"p{k}", f"p{k}", None]), a, b, a + rng.randint(1, 4), b + rng.randint(1, 4))
    add("twin", 3, 3, 6, 6)
    add("other twin", 3, 3, 6, 6)
    layer = frame(spark, rows, "capakey string, geometry string", ["geometry"])
    found = coverage_faults(layer, "capakey", cell_size=cell).collect()
    got = sorted((r.kind, round(r.area, 6), *(round(v, 6) for v in r[2:6]), tuple(r["keys"])) for r in found)
    assert got == _brute_force(squares, size)


def test_a_hole_counts_and_nothing_gives_nothing(spark):
    hole = "POLYGON((0 0,9 0,9 9,0 9,0 0),(3 3,3 5,5 5,5 3,3 3))"
    layer = frame(spark, [("ring", hole)], "k string, g string", ["g"])
    assert [(r.kind, r.area, r["keys"]) for r in coverage_faults(layer, "k", "g").collect()] == [
        ("gap", 4.0, ["ring"])]
    assert coverage_faults(layer.limit(0), "k", "g").count() == 0
