"""Layers stored along a Hilbert curve. The shapes are made up for the test."""
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from groundwork.plans import stores
from groundwork.sources.located import hilbert_place, read_near, write_located
from groundwork.sources.warehouse import Warehouse
from helpers import box, frame


def test_curve_visits_every_cell_once_and_never_jumps(spark):
    cells = spark.range(256).select((F.col("id") % 16).alias("x"), F.floor(F.col("id") / 16).alias("y"))
    path = cells.withColumn("at", hilbert_place(F.col("x"), F.col("y"), 4)).orderBy("at").collect()
    assert [r.at for r in path] == list(range(256))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(path, path[1:]))


def test_the_place_of_a_row_is_a_single_call(spark):
    """Spark runs functions over arrays step by step and without compiling them, far too slow for each row."""
    row = spark.range(1 << 32, (1 << 32) + 9).select(F.expr("id % 65536").alias("x"), F.lit(40_000).alias("y"))
    placed = row.select(hilbert_place(F.col("x"), F.col("y"), 16).alias("at"))
    assert "lambda" not in placed._jdf.queryExecution().toString()
    assert placed.distinct().count() == 9


def test_reading_one_place_skips_most_row_groups(spark, tmp_path):
    rng = random.Random(1)
    rows = [("k", box(x := rng.randint(0, 9000), y := rng.randint(0, 9000), x + 20, y + 20))
            for _ in range(4000)] + [("k", None), ("k", "POLYGON EMPTY")]
    layer = frame(spark, rows, "capakey string, geometry string", ["geometry"]).repartition(7)
    wh = Warehouse(spark, str(tmp_path))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):  # writing again replaces the earlier files
            write_located(wh, "parcels", layer)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert wh.read("parcels").count() == len(rows)
    near = read_near(wh, "parcels", 1000, 1000, 1100, 1100)
    want = [r for r in layer.filter("geometry is not null").collect() if r.geometry]
    assert 0 < near.count() < len(want) / 100
    groups = met = 0
    for file in Path(tmp_path, "parcels").glob("*.parquet"):
        data = pq.ParquetFile(file).metadata
        names = [data.schema.column(i).name for i in range(data.num_columns)]
        for g in range(data.num_row_groups):
            s = {n: data.row_group(g).column(names.index(n)).statistics
                 for n in ("xmin", "ymin", "xmax", "ymax")}
            groups += 1
            met += (s["xmin"].has_min_max and s["xmin"].min <= 1100 and s["xmax"].max >= 1000
                    and s["ymin"].min <= 1100 and s["ymax"].max >= 1000)
    assert groups >= 8 and met <= groups / 3


def test_rows_near_each_zone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r.layer, r.project_id): r.rows
             for r in stores.write_layers_by_location(spark, folder).collect()}
    from groundwork.plans.jobs import _read
    from groundwork.sources.layers import GEOMETRY_COLUMN, with_bbox
    zones = with_bbox(_read(spark, folder, "zones")).select("id", "xmin", "ymin", "xmax", "ymax").collect()
    want = {}
    for name in ("buildings", "zoning", "parcels"):
        rows = with_bbox(_read(spark, folder, name), GEOMETRY_COLUMN[name]).select(
            "xmin", "ymin", "xmax", "ymax").dropna().toPandas()
        for z in zones:
            n = int(((rows.xmin <= z.xmax) & (rows.xmax >= z.xmin)
                     & (rows.ymin <= z.ymax) & (rows.ymax >= z.ymin)).sum())
            if n:
                want[name, z.id] = n
    assert found == want
