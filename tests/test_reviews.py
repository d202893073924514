"""The review jobs over a hand-built folder of tables whose results can be worked out on paper.

All names, accounts and parcels are made up for the test.
"""

import datetime as dt

import pytest

from groundwork.plans import jobs, reviews, stores
from helpers import box, frame

STREET = "00000A0000/00A000"
UTC = dt.timezone.utc


def day(y, m, d):
    return dt.datetime(y, m, d, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    early = day(2023, 6, 1)
    b, b_again = box(50, 10, 80, 40), "POLYGON((80 40,50 40,50 10,80 10,80 40))"
    tables = {
        "zones": ([(1, "North", box(0, 0, 500, 100)), (2, "Unasked", box(690, -10, 730, 30))],
                  "id long, naam string, geometry string"),
        "zoning": ([("0100 ", "res", box(-50, 0, 600, 60)), ("0106", "other", box(0, 60, 500, 150))],
                   "hoofdcode string, voorschriften string, geometry string"),
        "parcels": ([("A", box(10, 10, 40, 40), None, day(2025, 3, 1)),
                     ("A", box(10, 10, 40, 40), None, day(2025, 3, 1)),
                     ("B", b, None, day(2025, 5, 1)),
                     ("C", box(90, 10, 100, 20), None, day(2025, 4, 1)),
                     ("D", box(110, 70, 150, 95), None, early),
                     ("E", box(700, 0, 720, 20), None, early),
                     ("F", None, None, early),
                     ("G", box(500, 10, 530, 40), None, early),
                     (STREET, box(10, 5, 40, 10), None, early),
                     (STREET, box(20, 0, 60, 10), None, early)],
                    "capakey string, geometry string, area_declared double, updated_at timestamp"),
        "parcel_archive": ([(1, "A", box(10, 10, 30, 40), day(2023, 1, 1), day(2025, 3, 1)),
                            (2, "B", b_again, day(2023, 1, 1), day(2025, 5, 1)),
                            (3, "X", box(0, 0, 5, 5), day(2022, 1, 1), day(2023, 1, 1)),
                            (4, "X", box(90, 10, 120, 40), day(2023, 1, 1), day(2025, 2, 1)),
                            (5, "Y", box(5000, 5000, 5010, 5010), day(2022, 1, 1),
                             day(2022, 6, 1))],
                           "version_id long, capakey string, geometry string, "
                           "updated_at timestamp, replaced_at timestamp"),
        "buildings": ([(1, box(60, 20, 65, 25), "main", dt.date(2024, 3, 10), early),
                       (2, box(80, 20, 85, 25), "annex", dt.date(2024, 1, 5), early)],
                      "oidn long, shape string, building_type string, measured_on date, "
                      "loaded_at timestamp"),
        "ground_register": ([(i, k, "res", g, "u0", early) for i, k, g in (
            (1, "A", "MULTIPOLYGON(((40 10,10 10,10 40,40 40,40 10)))"), (2, "Z", box(200, 10, 230, 40)), (3, "B", b),
            (4, "D", box(110, 70, 150, 95)), (5, "C", box(90, 10, 100, 20)),
            (6, None, "POLYGON EMPTY"))],
            "entry_id long, capakey string, voorschriften string, geometry string, "
            "created_by string, created_at timestamp"),
        "users": ([("u1", "MUNI_ann.lee", "MUNI_ANN.LEE", "ann@example.org", early)],
                  "id string, user_name string, normalized_user_name string, email string, "
                  "created_at timestamp"),
        "project_requests": ([(7, "North", "analyze", "Ann", "Lee", day(2025, 2, 2)),
                              (8, "North", "Analyze ", "Ann", "Lee", day(2025, 1, 2)),
                              (9, "North", "analyze", "No", "One", day(2025, 1, 1)),
                              (10, "Unasked", "input", "Ann", "Lee", day(2025, 1, 1))],
                             "request_id long, naam string, mode string, first_name string, "
                             "last_name string, requested_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        shapes = [c for c in ("geometry", "shape") if f" {c} string" in f" {schema}"]
        frame(spark, rows, schema, shapes).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def rows(df, *cols):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r)
            for r in df.select(*cols).collect()}


def test_outcome_of_every_parcel(spark, folder):
    out = reviews.explain_parcel_screening(spark, folder)
    assert rows(out, "capakey", "outcome", "free_area") == {
        ("A", "ground", 900.0), ("B", "built", None), ("C", "too_small", 100.0),
        ("D", "not_residential", None), ("E", "not_residential", None), ("F", "bad_geometry", None),
        ("G", "outside_zones", None), (STREET, "ground", 400.0)}


def test_take_up_starts_at_the_first_survey_and_keeps_a_row_for_free_plots(spark, folder):
    out = reviews.vacant_land_take_up(spark, folder)
    assert rows(out, "month", "plots", "area", "area_left") == {
        (dt.date(2024, 1, 1), 1, 900.0, 1300.0), (None, 2, 1300.0, 1300.0)}


def test_history_ignores_redrawn_rings(spark, folder):
    out = reviews.parcel_history_diff(spark, folder)
    assert rows(out, "capakey", "side", "change", "area") == {
        ("A", "old", "moved", 600.0), ("A", "new", "moved", 900.0),
        ("X", "old", "removed", 900.0), ("C", "new", "added", 100.0)}


def test_register_review_names_the_first_reason(spark, folder):
    out = reviews.review_stored_grounds(spark, folder)
    assert rows(out, "entry_id", "status", "residential_area") == {
        (1, "vacant", 900.0), (2, "parcel_gone", 900.0), (3, "built", 900.0),
        (4, "not_residential", 0.0), (5, "too_small", 100.0), (6, "bad_geometry", None)}


def test_successors_share_the_last_shape_only(spark, folder):
    out = reviews.trace_parcel_successors(spark, folder)
    assert rows(out, "capakey", "successor", "shared_area", "share") == {
        ("X", "C", 100.0, 0.111111), ("Y", None, 0.0, 0.0)}


def test_frontage_counts_overlapping_strips_once(spark, folder):
    out = reviews.ground_street_frontage(spark, folder).collect()
    assert [(r.capakey, r.area) for r in out] == [("A", 900.0)]
    assert out[0].frontage == pytest.approx(30.0, abs=0.01)


def test_requested_zones_store_under_the_earliest_valid_request(spark, folder):
    out = stores.screen_requested_zones(spark, folder)
    assert rows(out, "request_id", "capakey", "area", "created_by") == {(8, STREET, 400.0, "u1")}


def test_rerun_of_changed_zones_adds_what_a_full_run_would(spark, folder):
    grounds = rows(jobs.potential_building_grounds(spark, folder), "capakey", "area")
    assert grounds == {("A", 900.0), (STREET, 400.0)}
    # A is in the register already and the street strip is stored by the first run.
    assert stores.incremental_rescreen(spark, folder).count() == 0
