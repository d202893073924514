"""A hand-built scene whose building grounds can be worked out on paper."""

import pytest
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.plans import screening as S
from helpers import box, frame


@pytest.fixture(scope="module")
def scene(spark):
    zones = frame(spark, [(1, "North", box(0, 0, 500, 100))],
                  "id long, naam string, geometry string", ["geometry"])
    zoning = frame(spark, [("0100", "res-a", box(-50, 0, 300, 60)),
                           ("0102", "res-b", box(300, 0, 550, 60)),
                           ("0106", "other", box(0, 60, 500, 150))],
                   "hoofdcode string, voorschriften string, geometry string", ["geometry"])
    buildings = frame(spark, [(i, w) for i, w in enumerate([
        box(45, 15, 55, 25), box(90, 15, 95, 25), box(305, 15, 315, 25),
        box(510, 15, 520, 25), box(145, 25, 155, 35), box(250, 40, 258, 48)])],
        "oidn long, shape string", ["shape"])
    parcels = frame(spark, [
        ("A", box(10, 10, 30, 40)), ("A", box(10, 10, 30, 40)),
        ("B", box(40, 10, 60, 40)), ("C", box(70, 10, 90, 40)),
        ("D", box(100, 10, 115, 30)), ("E", box(10, 70, 40, 95)),
        ("F", box(280, 10, 320, 40)), ("G", box(480, 10, 530, 40)),
        ("H", box(-20, 10, 0, 40)),
        ("I", "POLYGON((130 10,170 10,170 50,130 50,130 10),"
              "(140 20,160 20,160 40,140 40,140 20))"),
        ("J", "POLYGON((180 40,190 40,190 70,200 70,200 40,210 40,210 80,180 80,180 40))"),
        ("K", "POLYGON((220 10,260 10,220 50,220 10))"),
        (None, box(340, 10, 360, 40)), ("L", None)],
        "capakey string, geometry string", ["geometry"])
    staged = S.stage_layers(buildings, zoning, parcels, zones)
    return staged, zones


def test_staging_counts(scene):
    staged, _ = scene
    assert staged["parcels"].count() == 13
    assert staged["zoning"].count() == 3
    assert staged["buildings"].count() == 5


def test_building_grounds(scene):
    staged, _ = scene
    grounds = S.potential_building_grounds(staged["parcels"], staged["zoning"],
                                           staged["buildings"])
    rows = sorted((r.capakey or "", r.voorschriften, round(r.area, 6)) for r in grounds.collect())
    assert rows == [("", "res-b", 600.0), ("A", "res-a", 600.0), ("F", "res-a", 600.0),
                    ("G", "res-b", 600.0), ("I", "res-a", 1200.0), ("J", "res-a", 400.0),
                    ("K", "res-a", 800.0)]
    assert sum(r[2] for r in rows) == 4800.0


def test_residential_zones(scene):
    staged, zones = scene
    res = S.residential_zones(staged["zoning"], zones)
    rows = sorted((r.naam, r.hoofdcode, r.area) for r in
                  res.select("naam", "hoofdcode", G.area("geometry").alias("area")).collect())
    assert rows == [("North", "0100", 18000.0), ("North", "0102", 12000.0)]


def test_overlay_keeps_touching_pieces(scene):
    staged, _ = scene
    overlay = S.overlay_intersection(staged["parcels"], staged["zoning"])
    assert overlay.count() == 13
    low = overlay.filter(G.dimension("geometry") < 2).count()
    assert low >= 1
