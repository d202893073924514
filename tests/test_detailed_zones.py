"""Results do not depend on how many vertices a zone is drawn with."""
from helpers import box, frame
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.plans import screening as S


def _detailed(a, b, c, d, steps=80):
    """The same box with extra vertices along its sides."""
    side = [k / steps for k in range(steps)]
    ring = ([(a + (c - a) * t, b) for t in side] + [(c, b + (d - b) * t) for t in side]
            + [(c - (c - a) * t, d) for t in side] + [(a, d - (d - b) * t) for t in side])
    ring.append(ring[0])
    return "POLYGON((" + ",".join(f"{x} {y}" for x, y in ring) + "))"


def test_coarse_and_detailed_zones_give_one_ground(spark):
    parcel = "POLYGON((10 10,10 40,25 40,40 40,40 10,10 10))"
    parcels = frame(spark, [("k", parcel)], "capakey string, geometry string", ["geometry"])
    zoning = frame(spark, [("0100", "v", box(-5, -5, 105, 105))],
                   "hoofdcode string, voorschriften string, geometry string", ["geometry"])
    buildings = frame(spark, [(1, box(500, 500, 501, 501))], "oidn long, shape string", ["shape"])
    for zones in ([box(0, 0, 100, 100), box(1, 1, 99, 99)],
                  [box(0, 0, 100, 100), _detailed(1, 1, 99, 99)]):
        drawn = frame(spark, [(i, z) for i, z in enumerate(zones)], "id long, geometry string",
                      ["geometry"])
        staged = S.stage_layers(buildings, zoning, parcels, drawn)
        out = S.potential_building_grounds(staged["parcels"], staged["zoning"], staged["buildings"])
        assert [round(r[0]) for r in out.select(G.area(F.col("geometry"))).collect()] == [900]
