"""Reports over a small hand-built town whose results can be worked out on paper.

All names, accounts and parcels are made up for the test. Two residential plots, A and B, lie side by
side and are free. C has a building, drawn again later; D and E share one and are zoned otherwise;
F is just as large as the least area, which is not enough. A street runs along the bottom.
"""

import datetime as dt
import re

import pytest

from groundwork.plans import reports, stores
from helpers import box, frame

A, B, C, D, E, F = (f"11001A000{i}/00A000" for i in range(1, 7))
STREET = "00000A0000/00A000"
EARLY = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
SHAPES = {
    "zones": "id long, naam string, geometry string",
    "zoning": "hoofdcode string, voorschriften string, geometry string",
    "parcels": "capakey string, geometry string, area_declared double, updated_at timestamp",
    "buildings": "oidn long, shape string, building_type string, measured_on date, loaded_at timestamp",
    "ground_register": "entry_id long, capakey string, voorschriften string, geometry string, "
                       "created_by string, created_at timestamp",
    "people": "person_id long, first_name string, last_name string",
    "users": "id string, user_name string, normalized_user_name string, email string, "
             "created_at timestamp",
    "project_requests": "request_id long, naam string, mode string, first_name string, "
                        "last_name string, requested_at timestamp",
}
TOWN = {
    "zones": [(1, "North", box(0, 0, 100, 100)), (2, "north ", box(95, 0, 150, 100)),
              (3, "Far", box(1000, 0, 1100, 100))],
    "zoning": [("0100", "res", box(-50, 0, 200, 50)), ("0106", "other", box(-50, 50, 200, 100)),
               ("0100", "res", box(1000, 0, 1010, 10)), ("0100", "alt", box(1000, 0, 1010, 10))],
    "parcels": [(A, box(10, 10, 40, 40), None, EARLY), (A, box(10, 45, 20, 55), 100.0, EARLY),
                (B, box(40, 10, 70, 40), 1000.0, EARLY), (C, box(100, 10, 130, 40), 905.0, EARLY),
                (D, box(60, 60, 90, 90), None, EARLY), (E, box(90, 60, 120, 90), None, EARLY),
                (F, box(140, 10, 150, 40), None, EARLY), (STREET, box(-20, 0, 150, 1), None, EARLY),
                (F.lower(), None, None, EARLY), (None, None, 5.0, EARLY)],
    "buildings": [(1, box(110, 20, 120, 30), "main", None, EARLY),
                  (1, box(110, 20, 120, 32), "main", None, LATE),
                  (2, box(85, 70, 95, 80), "annex", None, EARLY)],
    "ground_register": [(1, A, "res", box(10, 10, 40, 40), "u1", EARLY),
                        (2, A, "res", "POLYGON((40 10,10 10,10 40,40 40,40 10))", "u1", LATE),
                        (3, A, None, box(10, 10, 40, 40), "u1", LATE)],
    "people": [(1, "Ann", "Lee"), (2, "Bob", "Ray"), (3, "No", "One"), (4, None, "Lee")],
    "users": [("u1", "MUNI_ann.lee", None, None, EARLY), ("u2", "MUNI_BOB.RAY", None, None, EARLY)],
    "project_requests": [(1, "North", "analyze", "Ann", "Lee", EARLY),
                         (2, "Nowhere", "Analyze ", "Ann", "Lee", LATE)],
}


def _write(spark, root, tables):
    for name, rows in tables.items():
        shapes = [c for c in ("geometry", "shape") if f" {c} string" in SHAPES[name]]
        frame(spark, rows, SHAPES[name], shapes).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("town"), TOWN)


def _rows(df, columns=None):
    def plain(v):
        return round(v, 6) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v
    found = (df.select(*columns.split()) if columns else df).collect()
    return sorted((tuple(map(plain, r)) for r in found), key=repr)


def test_types_and_faults_of_a_layer(spark, town):
    kinds = reports.geometry_type_summary(spark, town).filter("layer = 'parcels'")
    assert [r[1:] for r in _rows(kinds, "geom_type rows max_vertices max_side")] == [
        (2, None, None), (8, 5, 170.0)]
    issues = reports.validate_layer_geometries(spark, town).filter("layer = 'parcels'")
    assert _rows(issues, "issue rows share") == [("null", 2, 0.2), ("ok", 8, 0.8)]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_touching_features_are_compared_once(spark):
    shapes = [(1, box(0, 0, 120, 40)), (2, box(120, 0, 200, 40)), (3, box(60, 40, 90, 300)),
              (4, box(500, 0, 510, 9))]
    links = reports._touching(frame(spark, shapes, "id long, geometry string", ["geometry"]), "id")
    assert _rows(links) == [(1, 2), (1, 3)]
    assert re.search(r"src#\d+L < dst#\d+L.*gw_intersects", _plan(links))


def test_register_comparison_works_out_the_grounds_once(spark, town):
    compared = stores.register_vs_fresh_run(spark, town)
    assert _rows(compared) == [("both", 1, 900.0), ("new", 1, 900.0), ("register_only", 1, 900.0)]
    assert _plan(compared).count("gw_intersection(") <= 1


def test_a_division_of_the_grounds_folder_is_one_file(spark, town):
    spread_out = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "61"}
    usual = {name: spark.conf.get(name) for name in spread_out}
    for name, value in spread_out.items():
        spark.conf.set(name, value)
    try:
        divisions = stores.write_grounds_folder(spark, town)
        assert _rows(divisions) == [("11001", 2, 1800.0)]
        assert len(divisions.inputFiles()) == 1
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
