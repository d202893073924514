"""Screening jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input Parquet tables (``zones``,
``parcels``, ``zoning``, ``buildings``, ``users``, ``people``, ``project_requests``,
``ground_register``) and returns a DataFrame. Jobs that store results write them to a fresh
warehouse folder inside the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators import filters as FL
from groundwork.plans import screening as S
from groundwork.sources import staging as ST
from groundwork.sources.layers import (GEOMETRY_COLUMN, SPATIAL_LAYERS, layer_profile,
                                       read_input, read_layer, table_path)
from groundwork.sources.warehouse import Warehouse


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name in GEOMETRY_COLUMN:
        G.ensure_geometry_functions(spark)
    return read_input(spark, data_dir, name)


def stage_all(spark: SparkSession, data_dir: str, wh: Warehouse | None = None,
              project_ids=None, mode: str = "replace") -> Warehouse:
    """Clip buildings, zoning and parcels to the zones and store the three staging tables."""
    wh = wh or Warehouse.fresh(spark, "screening")
    zones = _read(spark, data_dir, "zones")
    staged = S.stage_layers(_read(spark, data_dir, "buildings"), _read(spark, data_dir, "zoning"),
                            _read(spark, data_dir, "parcels"), zones, project_ids)
    for layer, table in ST.STAGING_TABLE.items():
        ST.write_staging(wh, table, staged[layer], zones, project_ids, mode)
    return wh


def staged_tables(wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (ST.read_staged(wh, "staged_parcels"), ST.read_staged(wh, "staged_zoning"),
            ST.read_staged(wh, "staged_buildings"))


def staged_clips(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The staged pieces of all zones as a lazy plan (parcels, zoning, buildings), not stored.

    Read-only reports compose these directly, so the clips run inside their own plan.
    """
    st = S.stage_layers(_read(spark, data_dir, "buildings"), _read(spark, data_dir, "zoning"),
                        _read(spark, data_dir, "parcels"), _read(spark, data_dir, "zones"))
    return st["parcels"], st["zoning"], st["buildings"]


# ---- reading -------------------------------------------------------------------------

def read_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spatial layer: rows, null and empty geometries and the extent of the boxes."""
    out = None
    for name in SPATIAL_LAYERS:
        prof = layer_profile(read_layer(spark, table_path(data_dir, name), name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


# ---- staging -------------------------------------------------------------------------

def stage_project_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all zones and report pieces, area and low-dimension pieces per layer and zone."""
    wh = stage_all(spark, data_dir)
    return ST.staging_summary(wh)


def clip_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building footprints cut to every zone they meet, with area and dimension of each piece."""
    pieces = S.clip_to_zones(_read(spark, data_dir, "buildings"), _read(spark, data_dir, "zones"),
                             "shape", ["oidn", "loaded_at"])
    return pieces.select("oidn", "loaded_at", "project_id",
                         G.area("geometry").alias("area"),
                         G.dimension("geometry").alias("dimension"))


# ---- the two screening outputs -------------------------------------------------------

def potential_building_grounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacant residential parcel pieces above 300 m² inside the project zones."""
    grounds = S.potential_building_grounds(*staged_clips(spark, data_dir))
    return S.with_area_and_box(grounds).select(
        "capakey", "voorschriften", "area", "xmin", "ymin", "xmax", "ymax")


def residential_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential zoning pieces of every zone, labelled with the zone name."""
    _, zoning, _ = staged_clips(spark, data_dir)
    res = S.residential_zones(zoning, _read(spark, data_dir, "zones"))
    res = res.withColumn("area", G.area("geometry"))
    return S.with_area_and_box(res).select(
        "naam", "project_id", "hoofdcode", "voorschriften", "area",
        "xmin", "ymin", "xmax", "ymax")


def overlay_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged parcel pieces overlaid with staged residential zoning pieces."""
    parcels, zoning, _ = staged_clips(spark, data_dir)
    pairs = S.overlay_intersection(parcels, zoning)
    return pairs.select("parcel_project_id", "zoning_project_id", "capakey", "hoofdcode",
                        "voorschriften", G.area("geometry").alias("area"),
                        G.dimension("geometry").alias("dimension"))


# ---- joins between the raw layers ----------------------------------------------------

def spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel paired with every footprint it meets, flagged when they only touch."""
    from groundwork.operators.spatial import spatial_join as join
    parcels = _read(spark, data_dir, "parcels").filter(FL.usable("geometry"))
    buildings = (_read(spark, data_dir, "buildings").filter(FL.usable("shape"))
                 .select("oidn", "loaded_at", "shape"))
    pairs = join(parcels.select("capakey", "geometry"), buildings, "geometry", "shape",
                 S.FINE_CELL, any_size=True)
    return pairs.select("capakey", "oidn", "loaded_at",
                        (F.substring(G.relate("geometry", "shape"), 1, 1) == "F")
                        .alias("touch_only"))


def spatial_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels that meet no footprint at all, not even along their boundary."""
    from groundwork.operators.spatial import spatial_anti_join as anti
    parcels = _read(spark, data_dir, "parcels").filter(FL.usable("geometry"))
    buildings = _read(spark, data_dir, "buildings").filter(FL.usable("shape")).select("shape")
    keys = ["capakey", "geometry", "area_declared", "updated_at"]
    kept = anti(parcels, buildings, keys, "geometry", "shape", S.FINE_CELL, any_size=True)
    return kept.select("capakey", G.area("geometry").alias("area"))
