"""Row filters and stamps on values at their edges."""

import datetime as dt

from pyspark.sql import functions as F

from groundwork.operators import filters as FL
from helpers import box, frame

BOW_TIE = "POLYGON((0 0,10 10,10 0,0 10,0 0))"


def _layer(spark, *shapes):
    return frame(spark, list(enumerate(shapes)), "n int, geometry string", ["geometry"])


def _kept(df):
    return sorted(r.n for r in df.collect())


def test_area_must_exceed_the_threshold(spark):
    layer = _layer(spark, box(0, 0, 30, 10), box(0, 0, 30, 10.001), None, BOW_TIE)
    assert _kept(FL.filter_min_area(layer)) == [1]
    assert _kept(FL.filter_min_area(layer, min_area=299.9)) == [0, 1]


def test_valid_rows_and_empty_geometry(spark):
    layer = _layer(spark, box(0, 0, 1, 1), "POLYGON EMPTY", None, BOW_TIE)
    assert _kept(FL.filter_valid(layer)) == [0]
    assert _kept(FL.filter_valid(layer, drop_empty=False)) == [0, 1]


def test_zones_chosen_by_list_or_table(spark):
    zones = spark.range(5)
    wanted = spark.createDataFrame([(1,), (1,), (9,), (None,)], "z long")
    assert FL.select_zones(zones).count() == 5
    assert [r.id for r in FL.select_zones(zones, [1, 3, 9]).collect()] == [1, 3]
    assert [r.id for r in FL.select_zones(zones, wanted).collect()] == [1]
    assert FL.select_zones(zones, []).count() == 0


def test_one_stamp_for_all_rows(spark):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    out = FL.stamp_audit(spark.range(3), "u1", when)
    stamps = out.select("created_by", F.unix_timestamp("created_at")).distinct().collect()
    assert [tuple(r) for r in stamps] == [("u1", int(when.timestamp()))]
    assert FL.stamp_audit(spark.range(3), None).select("created_at").distinct().count() == 1


def test_distinct_features_ignores_ring_start_and_counts_nulls_once(spark):
    layer = frame(spark, [("a", box(0, 0, 1, 1)), ("a", "POLYGON((1 1,0 1,0 0,1 0,1 1))"),
                          ("b", box(0, 0, 1, 1)), ("a", None), ("a", None), (None, None)],
                  "k string, geometry string", ["geometry"])
    out = FL.distinct_features(layer, ["k"], count_col="n")
    assert sorted((r.k or "", r.geometry is None, r.n) for r in out.collect()) == [
        ("", True, 1), ("a", False, 2), ("a", True, 2), ("b", False, 1)]
