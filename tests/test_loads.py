"""Loads of several files. All footprints are made up for the test."""
import datetime as dt

from groundwork.sources.layers import SCHEMAS
from groundwork.streaming import loads as L


def test_a_load_of_many_files_is_one_micro_batch(spark, tmp_path):
    folder, seen = str(tmp_path / "loads"), []

    def handle(batch, epoch):
        seen.append((epoch, sorted(r["oidn"] for r in batch.collect())))

    for load in (range(0, 40), range(40, 80)):
        rows = [(k, None, "main", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)) for k in load]
        spark.createDataFrame(rows, SCHEMAS["buildings"]).repartition(4).write.mode("append").parquet(folder)
        L.drain(L.read_loads(spark, folder, "buildings"), handle, str(tmp_path / "progress"))
    assert seen == [(0, list(range(40))), (1, list(range(40, 80)))]
