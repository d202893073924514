"""Geometry functions: repair, canonical form, clipping of mixed collections."""

from pyspark.sql import functions as F

from groundwork.functions import geometry as G


def one(spark, expr):
    return spark.sql(f"SELECT {expr} AS v").first()["v"]


def test_bow_tie_repairs_to_two_triangles(spark):
    wkt = "'POLYGON((0 0,40 40,40 0,0 40,0 0))'"
    assert one(spark, f"gw_is_valid(gw_from_text({wkt}))") is False
    assert one(spark, f"gw_area(gw_make_valid(gw_from_text({wkt})))") == 800.0
    assert one(spark, f"gw_num_polygons(gw_make_valid(gw_from_text({wkt})))") == 2
    assert one(spark, f"gw_is_valid(gw_make_valid(gw_from_text({wkt})))") is True


def test_valid_geometry_is_left_alone(spark):
    wkt = "'POLYGON((0 0,10 0,10 10,0 10,0 0))'"
    assert one(spark, f"gw_make_valid(gw_from_text({wkt})) = gw_from_text({wkt})") is True


def test_mixed_collection_is_clipped_per_component(spark):
    gc = "'GEOMETRYCOLLECTION(POLYGON((0 0,9 0,9 9,0 0)),LINESTRING(20 0,30 0))'"
    b = "'POLYGON((0 0,25 0,25 5,0 5,0 0))'"
    assert one(spark, f"gw_intersects(gw_from_text({gc}), gw_from_text({b}))") is True
    piece = f"gw_intersection(gw_from_text({gc}), gw_from_text({b}))"
    assert one(spark, f"gw_area({piece})") == 32.5
    assert one(spark, f"gw_dimension({piece})") == 2


def test_canonical_ignores_start_direction_and_part_order(spark):
    variants = [
        "MULTIPOLYGON(((0 0,10 0,10 10,0 10,0 0)),((20 0,30 0,30 5,20 0)))",
        "MULTIPOLYGON(((30 0,30 5,20 0,30 0)),((10 10,10 0,0 0,0 10,10 10)))",
        "MULTIPOLYGON(((0 10,10 10,10 0,0 0,0 10)),((20 0,30 5,30 0,20 0)))",
    ]
    df = spark.createDataFrame([(v,) for v in variants], "w string")
    keys = df.select(G.canonical(G.from_text("w")).alias("k")).distinct().count()
    assert keys == 1


def test_canonical_keeps_repeated_vertices_apart(spark):
    a = "POLYGON((0 0,0 0,10 0,10 10,0 10,0 0))"
    b = "POLYGON((0 0,10 0,10 10,0 10,0 0))"
    c = "POLYGON((10 0,10 10,0 10,0 0,0 0,10 0))"
    df = spark.createDataFrame([(a,), (b,), (c,)], "w string")
    keys = {r.k for r in df.select(G.canonical(G.from_text("w")).alias("k")).collect()}
    assert len(keys) == 2


def test_promote_to_multi(spark):
    df = spark.createDataFrame([("POLYGON((0 0,1 0,1 1,0 0))",), ("POLYGON EMPTY",),
                                ("LINESTRING(0 0,1 1)",), (None,)], "w string")
    out = df.select(G.type_name(G.multi(G.from_text("w"))).alias("t"),
                    G.num_parts(G.multi(G.from_text("w"))).alias("n")).collect()
    assert [(r.t, r.n) for r in out] == [("MULTIPOLYGON", 1), ("MULTIPOLYGON", 0),
                                         ("MULTILINESTRING", 1), (None, None)]


def test_null_geometry_gives_null(spark):
    df = spark.createDataFrame([(None,)], "g binary")
    r = df.select(G.area("g").alias("a"), G.is_valid("g").alias("v"),
                  G.bounds("g").alias("b")).first()
    assert (r.a, r.v, r.b) == (None, None, None)
    assert df.filter(F.coalesce(G.is_valid("g"), F.lit(False))).count() == 0


def test_feature_inside_a_zone_is_clipped_as_by_an_overlay(spark):
    zone = "gw_from_text('POLYGON((0 0,100 0,100 100,0 100,0 0),(40 40,60 40,60 60,40 60,40 40))')"

    def clipped(wkt):
        return one(spark, f"gw_as_text(gw_clip(gw_from_text('{wkt}'), {zone}))")

    inside = "POLYGON ((10 20, 20 20, 20 10, 10 10, 10 20))"
    assert clipped("POLYGON((10 10,20 10,20 20,10 20,10 10))") == inside
    assert clipped("POLYGON((45 45,55 45,55 55,45 55,45 45))") is None
    around = f"gw_clip(gw_from_text('POLYGON((30 30,70 30,70 70,30 70,30 30))'), {zone})"
    assert one(spark, f"gw_area({around})") == 1200.0


def test_ring_that_goes_round_twice_is_invalid(spark):
    star = "POLYGON((0 10,6 -8,-9.5 3,9.5 3,-6 -8,0 10))"
    assert one(spark, f"gw_is_valid(gw_from_text('{star}'))") is False
    assert one(spark, "gw_is_valid(gw_from_text('POLYGON((0 0,4 0,5 3,2 5,0 0))'))") is True
    assert one(spark, "gw_is_valid(gw_from_text('POLYGON((0 0,4 0,0 0,0 0))'))") is False
