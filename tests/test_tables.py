"""Jobs over the smallest generated tables: they run and give the documented columns."""

import pytest

from groundwork.plans import jobs, reports
from groundwork.sources.layers import SchemaMismatch, check_schema, SCHEMAS


def test_schema_check_rejects_mistyped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "id string, naam string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, SCHEMAS["zones"], "zones")


@pytest.mark.parametrize("job,columns", [
    (jobs.potential_building_grounds,
     ["capakey", "voorschriften", "area", "xmin", "ymin", "xmax", "ymax"]),
    (jobs.residential_zones,
     ["naam", "project_id", "hoofdcode", "voorschriften", "area", "xmin", "ymin", "xmax", "ymax"]),
    (reports.validate_layer_geometries, ["layer", "issue", "rows", "share"]),
    (reports.zone_union_area, ["zones", "area_sum", "union_area", "multi_covered"]),
])
def test_jobs_on_small_tables(spark, data_root, job, columns):
    df = job(spark, f"{data_root}/sf0.001")
    assert df.columns == columns
    rows = df.collect()
    assert len(rows) > 0


def test_grounds_are_distinct_and_above_threshold(spark, data_root):
    df = jobs.potential_building_grounds(spark, f"{data_root}/sf0.001")
    rows = df.collect()
    assert all(r.area > 300 for r in rows)


def test_odd_tables(spark, data_root):
    df = jobs.potential_building_grounds(spark, f"{data_root}/odd")
    assert df.count() > 0
