"""The grid join against a brute-force pairing, at several cell sizes."""

import random

import pytest
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators.spatial import (box_pairs, group_unmatched, spatial_anti_join,
                                          spatial_join)
from groundwork.plans import screening as S
from helpers import box, frame


def random_boxes(seed, n, span=200, size=40):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x, y = rng.randint(0, span), rng.randint(0, span)
        w, h = rng.randint(0, size), rng.randint(0, size)
        if w == 0 and h == 0:
            rows.append((i, f"POINT({x} {y})"))
        elif w == 0 or h == 0:
            rows.append((i, f"LINESTRING({x} {y},{x + w} {y + h})"))
        else:
            rows.append((i, box(x, y, x + w, y + h)))
    rows.append((n, rows[0][1]))  # an exact copy of the first row
    rows.append((n + 1, None))
    rows.append((n + 2, "POLYGON EMPTY"))
    return rows


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame(random_boxes(1, 60), "lid long, lw string").select(
        "lid", G.from_text("lw").alias("lg"))
    right = spark.createDataFrame(random_boxes(2, 60), "rid long, rw string").select(
        "rid", G.from_text("rw").alias("rg"))
    return left, right


def brute_force(left, right):
    pairs = left.join(right, G.intersects("lg", "rg"))
    return sorted((r.lid, r.rid) for r in pairs.select("lid", "rid").collect())


@pytest.mark.parametrize("cell", [7.0, 25.0, 100.0, 1000.0])
def test_grid_join_equals_brute_force(spark, sides, cell):
    left, right = sides
    grid = spatial_join(left, right, "lg", "rg", cell)
    got = sorted((r.lid, r.rid) for r in grid.select("lid", "rid").collect())
    assert got == brute_force(left, right)


def test_broadcast_key_path_equals_brute_force(spark, sides):
    left, right = sides
    grid = spatial_join(left, right, "lg", "rg", 30.0, right_key="rid")
    got = sorted((r.lid, r.rid) for r in grid.select("lid", "rid").collect())
    assert got == brute_force(left, right)


def test_anti_join_and_matches_partition_the_input(spark, sides):
    left, right = sides
    usable = left.filter(F.coalesce(~G.is_empty("lg"), F.lit(False)))
    kept = spatial_anti_join(usable, right, ["lid", "lg"], "lg", "rg", 20.0)
    matched = {p[0] for p in brute_force(usable, right)}
    kept_ids = {r.lid for r in kept.collect()}
    all_ids = {r.lid for r in usable.collect()}
    assert kept_ids.isdisjoint(matched)
    assert kept_ids | matched == all_ids


def test_group_unmatched_equals_anti_join(spark, sides):
    left, right = sides
    usable = left.filter(F.coalesce(~G.is_empty("lg"), F.lit(False)))
    kept = group_unmatched(usable.withColumn("k", G.canonical("lg")), right, ["k"], "lg", "rg",
                           15.0)
    keys = {bytes(r.k) for r in kept.collect()}
    anti = spatial_anti_join(usable, right, ["lid", "lg"], "lg", "rg", 20.0)
    expected = {bytes(r.k) for r in anti.select(G.canonical("lg").alias("k")).collect()}
    assert keys == expected


def test_box_pairs_each_pair_once_and_copies_survive(spark, sides):
    left, right = sides
    pairs = box_pairs(left, right, "lg", "rg", 5.0).select("lid", "rid")
    assert pairs.count() == pairs.distinct().count()
    copies = pairs.filter(F.col("lid").isin(0, 60)).groupBy("lid").count().collect()
    assert len({r["count"] for r in copies}) <= 1


def test_plan_has_no_nested_loop_or_cartesian(spark, sides):
    left, right = sides
    plan = spatial_join(left, right, "lg", "rg", 25.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("key", [None, "rid"])
def test_stray_vertices_and_dense_spots_equal_brute_force(spark, key):
    """Boxes from a tenth of a metre to the whole region; many small ones in one spot."""
    rng = random.Random(9)

    def side(n, first):
        rows = [(first + i, box(x := rng.random() * 5, y := rng.random() * 5, x + 0.1, y + 0.1))
                for i in range(n)]
        for width in (30, 900, 20_000, 1_000_000):
            for _ in range(4):
                x, y = rng.uniform(-width, 5), rng.uniform(-width, 5)
                # A thin triangle: one vertex far away from the others.
                rows.append((first + len(rows), f"POLYGON(({x} {y},{x + 2} {y},{x + width} "
                                                f"{y + width},{x} {y}))"))
        return rows

    left = spark.createDataFrame(side(150, 0), "lid long, lw string").select(
        "lid", G.from_text("lw").alias("lg"))
    right = spark.createDataFrame(side(150, 1000), "rid long, rw string").select(
        "rid", G.from_text("rw").alias("rg"))
    found = spatial_join(left, right, "lg", "rg", 1.0, key, any_size=True)
    got = sorted((r.lid, r.rid) for r in found.select("lid", "rid").collect())
    assert got == brute_force(left, right)
    assert any(l % 1000 >= 150 and r % 1000 >= 150 for l, r in got)


def test_each_shared_piece_is_worked_out_once(spark, capsys):
    square = frame(spark, [(1, box(0, 0, 60, 60))], "id long, geometry string", ["geometry"])
    parcels = square.select(F.lit("A").alias("capakey"), "geometry")
    zoning = square.select(F.lit("0100").alias("hoofdcode"), F.lit("a").alias("voorschriften"), "geometry")
    staged = [S.clip_to_zones(parcels, square, "geometry", ["capakey"]),
              S.clip_to_zones(zoning, square, "geometry", ["hoofdcode", "voorschriften"])]
    pieces = S.overlay_candidates(*staged)
    pieces.explain()
    plan = capsys.readouterr().out
    assert plan.count("gw_clip(") == 2
    assert plan.count("gw_intersection(") == 1
    # The exact test comes after the comparison of the boxes.
    pair = next(line for line in plan.splitlines() if "gw_intersects(" in line)
    assert pair.index("_lx0") < pair.index("gw_intersects(")
    assert [tuple(r) for r in pieces.select("capakey", "area").collect()] == [("A", 3600.0)]
