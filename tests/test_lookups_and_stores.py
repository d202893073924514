"""Login formatting, account and zone lookups, insert-only stores and staging writes."""

import datetime as dt

import pytest

from groundwork.operators import lookups as LK
from groundwork.plans import screening as S
from groundwork.plans.stores import analyze
from helpers import box, frame


def test_login_format(spark):
    # Made-up people for the test.
    people = spark.createDataFrame([(1, " Ada ", "EXAMPLE"), (2, None, "x"),
                                    (3, "Jan", "van Dijk")], "person_id long, first_name string, last_name string")
    out = {r.person_id: r.user_name for r in LK.format_user_names(people, "ORG_").collect()}
    assert out == {1: "ORG_ada.example", 2: None, 3: "ORG_jan.van dijk"}


def test_user_lookup_takes_smallest_id_and_exact_case(spark):
    # Made-up accounts for the test.
    users = spark.createDataFrame([("b", "MUNI_ada.example"), ("a", "MUNI_ada.example"),
                                   ("c", "MUNI_Bob.smith")], "id string, user_name string")
    people = spark.createDataFrame([(1, "Ada", "Example"), (2, "Bob", "Smith")],
                                   "person_id long, first_name string, last_name string")
    out = {r.person_id: r.user_id for r in LK.resolve_user_ids(people, users).collect()}
    assert out == {1: "a", 2: None}


def test_zone_lookup(spark):
    zones = spark.createDataFrame([(3, "A"), (7, "A"), (5, "B")], "id long, naam string")
    names = spark.createDataFrame([("A",), ("C",), (None,)], "naam string")
    out = {r.naam: r.project_id for r in LK.lookup_project_ids(names, zones).collect()}
    assert out == {"A": 3, "C": None, None: None}


def test_mode_normalisation(spark):
    df = spark.createDataFrame([(" Analyze ",), ("INPUT",), ("other",), (None,)], "mode string")
    assert [r.m for r in df.select(LK.normalize_mode("mode").alias("m")).collect()] == \
        ["analyze", "input", None, None]


def _grounds(spark):
    rows = [("A", "res", box(0, 0, 20, 20)), ("A", "res", "POLYGON((20 20,20 0,0 0,0 20,20 20))"),
            (None, "res", box(30, 0, 50, 20)), ("B", None, box(60, 0, 80, 20))]
    return frame(spark, rows, "capakey string, voorschriften string, geometry string",
                 ["geometry"])


def _zones(spark, *ids):
    return frame(spark, [(i, f"Z{i}", box(0, 0, 100, 100)) for i in ids],
                 "id long, naam string, geometry string", ["geometry"])


def _pieces(spark, *ids):
    return frame(spark, [(i, "K", box(0, 0, 1, 1)) for i in ids],
                 "project_id long, capakey string, geometry string", ["geometry"])
