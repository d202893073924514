"""Queries without geometry compared with their reference SQL run by DuckDB."""

import duckdb
import pytest

from groundwork.plans import reports

TABLES = ["zones", "parcels", "zoning", "users", "project_requests", "ground_register"]

CASES = [
    (reports.list_project_ids, reports.LIST_PROJECT_IDS_SQL),
    (reports.lookup_project_ids, reports.LOOKUP_PROJECT_IDS_SQL),
    (reports.register_stale_entries, reports.REGISTER_STALE_ENTRIES_SQL),
    (reports.login_conflicts, reports.LOGIN_CONFLICTS_SQL),
    (reports.approx_heavy_parcel_keys, reports.APPROX_HEAVY_PARCEL_KEYS_SQL),
    (reports.validate_zoning_codes, reports.VALIDATE_ZONING_CODES_SQL),
]


def normal(value):
    if isinstance(value, list):
        return tuple(value)
    if hasattr(value, "isoformat"):
        return value.replace(tzinfo=None).isoformat()
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted((tuple(normal(v) for v in row) for row in con.execute(sql).fetchall()),
                      key=repr)
    got = sorted((tuple(normal(v) for v in row) for row in job(spark, folder).collect()),
                 key=repr)
    assert got == expected
