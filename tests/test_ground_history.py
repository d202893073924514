"""Periods of vacancy over a hand-made history. All parcels and dates are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from groundwork.operators.periods import merge_periods
from groundwork.plans import grounds, jobs
from groundwork.plans import screening as S
from helpers import box, frame


def day(month, d=1, year=2024):
    return dt.datetime(year, month, d)


def test_merged_periods_equal_a_calendar(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        a = rng.randrange(60)
        b = a + rng.randint(-3, 9)
        rows.append((rng.choice("abcdefgh"), a, None if rng.random() < 0.02 else b))
    rows += rows[:40]
    want = []
    for key in "abcdefgh":
        days = {d for k, a, b in rows if k == key for d in range(a, 999 if b is None else b)}
        for d in sorted(days):
            if d - 1 not in days:
                end = next(e for e in range(d, 1000) if e not in days)
                want.append((key, d, None if end == 999 else end))
    df = spark.createDataFrame(rows, "k string, a int, b int").repartition(5)
    assert sorted(map(tuple, merge_periods(df, "k", "a", "b").collect())) == sorted(want)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("history")
    plot = box(10, 10, 40, 40)
    now = [("kept", plot, None, day(3)),  # redrawn without a break, never built on
           ("built", box(50, 10, 80, 40), None, day(1)),
           ("late", box(90, 10, 120, 40), None, day(6)),  # footprint older than the parcel
           ("small", box(130, 10, 140, 20), None, day(1)),
           ("grown", box(150, 10, 180, 40), None, day(5)),
           ("split", box(200, 10, 230, 40), None, day(1)), ("split", box(240, 10, 270, 40), None, day(2)),
           ("outside", box(900, 10, 930, 40), None, day(1)),
           ("00000A0000/00A000", box(300, 10, 330, 40), None, day(1)), (None, plot, None, day(1)),
           ("broken", "POLYGON((0 0,50 50,50 0,0 50,0 0))", None, day(1)), ("void", None, None, day(1))]
    past = [(1, "kept", box(10, 10, 30, 40), day(1), day(3)),
            (2, "grown", box(150, 10, 160, 20), day(2), day(5)),  # too small by then
            (3, "grown", box(150, 10, 180, 40), day(1), day(2)),
            (4, "gone", box(350, 10, 380, 40), day(1), day(7)),
            (5, "gone", box(350, 10, 380, 40), day(8), day(7))]  # ends before it begins
    built = [(1, box(60, 20, 65, 25), "main", dt.date(2024, 4, 10), day(9)),
             (1, box(60, 20, 66, 25), "main", dt.date(2024, 5, 1), day(10)),
             (2, box(120, 20, 125, 25), "main", dt.date(2023, 4, 10), day(1)),  # touches "late"
             (3, box(205, 20, 210, 25), "main", dt.date(2024, 3, 1), day(4))]
    tables = {
        "zones": ([(1, "z", box(0, 0, 500, 100))], "id long, naam string, geometry string"),
        "zoning": ([("0100", "res", box(-50, 0, 600, 60))],
                   "hoofdcode string, voorschriften string, geometry string"),
        "parcels": (now, "capakey string, geometry string, area_declared double, updated_at timestamp"),
        "parcel_archive": (past, "version_id long, capakey string, geometry string, "
                                 "updated_at timestamp, replaced_at timestamp"),
        "buildings": (built, "oidn long, shape string, building_type string, measured_on date, "
                             "loaded_at timestamp")}
    for name, (rows, schema) in tables.items():
        shapes = [c for c in ("geometry", "shape") if f" {c} string" in f" {schema}"]
        frame(spark, rows, schema, shapes).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_vacant_periods_of_a_hand_made_history(spark, folder):
    found = {tuple(r) for r in grounds.ground_vacancy_periods(spark, folder).collect()}
    assert found == {
        ("kept", day(1), None), ("built", day(1), day(4, 10)), ("grown", day(1), day(2)),
        ("grown", day(5), None), ("split", day(1), None), ("gone", day(1), day(7))}
    assert grounds.ground_vacancy_periods(spark, folder).count() == len(found)


def test_distance_to_the_nearest_footprint(spark, folder):
    found = {r.capakey: (r.distance, r.oidn)
             for r in grounds.nearest_footprint_to_grounds(spark, folder).collect() if r.xmin != 10}
    assert found == {"grown": (25.0, 2), "split": (30.0, 3), "00000A0000/00A000": (90.0, 3)}


def test_update_equals_the_difference_of_two_full_runs(spark, data_root):
    """On the smallest tables: additions and withdrawals lead from one full screening to the other."""
    folder, since = f"{data_root}/sf0.001", dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

    def key(r):
        return r.capakey, r.voorschriften, round(r.area, 3), *(round(v, 3) for v in r[-4:])

    def full(versions, buildings):
        found = S.with_area_and_box(grounds._screen(spark, folder, versions, buildings))
        return {key(r) for r in found.select("capakey", "voorschriften", "area", "xmin", "ymin", "xmax",
                                             "ymax").collect()}

    now, built = jobs._read(spark, folder, "parcels"), jobs._read(spark, folder, "buildings")
    old = grounds.parcel_versions(spark, folder).filter(
        (F.col("since") <= since) & (F.col("until").isNull() | (F.col("until") > since)))
    today, before = full(now, built), full(old, built.filter(F.col("loaded_at") <= since))
    changes = grounds.update_building_grounds(spark, folder, since).collect()
    added = {key(r) for r in changes if r.change == "added"}
    withdrawn = {key(r) for r in changes if r.change == "withdrawn"}
    assert len(added) + len(withdrawn) == len(changes) > 0
    assert added and withdrawn and not added & withdrawn
    assert (before - withdrawn) | added == today
    assert withdrawn == before - today and added == today - before


def test_an_update_screens_changed_land_once(spark, folder, monkeypatch):
    """A search for what is near reads its layer more than once, so it must not be given an unfinished screening."""
    searched = []
    near = grounds._near

    def note(layer, *rest):
        searched.append(layer._jdf.queryExecution().toString())
        return near(layer, *rest)

    monkeypatch.setattr(grounds, "_near", note)
    changes = grounds.update_building_grounds(spark, folder, dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc))
    assert {(r.change, r.capakey) for r in changes.collect()} >= {("added", "grown"), ("withdrawn", "gone")}
    assert len(searched) == 4
    assert not any("gw_intersection(" in plan for plan in searched)
