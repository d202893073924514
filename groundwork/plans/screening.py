"""The land screening: staging, building grounds and residential zones.

Inside the project zones, which pieces of cadastral parcels are zoned residential, have no
building on or against them, and are larger than 300 m²?

Three layers are first clipped to every project zone (staging). Building grounds then overlay
staged parcel pieces with staged residential zoning, repair the shared pieces, keep those above
the area threshold, drop every piece that meets a staged building and make the rest distinct.
Residential zones label the staged residential zoning with the zone name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators.filters import (RESIDENTIAL_CODES, clean_code, filter_residential,
                                          select_zones, usable)
from groundwork.operators.spatial import box_pairs, fits, group_unmatched, spatial_join, with_once

# Grid cell sides in metres. Zones and zoning polygons span hundreds of metres while parcels and
# footprints span tens, so a clip or overlay against the large layer uses coarse cells (the
# large side is exploded to keys and boxes only and broadcast after a size check), and joins
# between two fine layers use fine cells.
ZONE_CELL = 200.0
OVERLAY_CELL = 100.0
FINE_CELL = 50.0

# Broadcast limit for the zones table itself (rows).
ZONE_BROADCAST_ROWS = 1_000_000


def zone_geometries(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("id").alias("project_id"), F.col("geometry").alias("_zone"))


def clip_to_zones(layer: DataFrame, zones: DataFrame, geometry_col: str, keep: Sequence[str],
                  cell_size: float = ZONE_CELL) -> DataFrame:
    """One piece per intersecting (feature, zone), cut to the zone and tagged with project_id.

    Rows with null, empty or invalid geometry are not staged. A piece is the intersection of
    feature and zone as closed sets, so mere touching stages a point or line; an invalid piece is
    dropped. Repeated input rows give repeated pieces; overlapping zones give one piece each.
    """
    feats = (layer.filter(usable(geometry_col))
                  .select(*keep, F.col(geometry_col).alias("_feat")))
    pairs = box_pairs(feats, zone_geometries(zones), "_feat", "_zone", cell_size,
                      right_key="project_id")
    return (with_once(pairs, "geometry", G.clip("_feat", "_zone"))
                 .filter(F.col("geometry").isNotNull())
                 .select("project_id", *keep, "geometry"))


def stage_layers(buildings: DataFrame, zoning: DataFrame, parcels: DataFrame,
                 zones: DataFrame, project_ids=None) -> dict[str, DataFrame]:
    """Clip the three layers to the chosen zones (all by default), without ids.

    Buildings keep no attributes, zoning keeps hoofdcode and voorschriften as read, parcels keep
    capakey. ``buildings`` is read with its geometry column ``shape``.
    """
    chosen = select_zones(zones, project_ids)
    return {
        "buildings": clip_to_zones(buildings, chosen, "shape", []),
        "zoning": clip_to_zones(zoning, chosen, "geometry", ["hoofdcode", "voorschriften"]),
        "parcels": clip_to_zones(parcels, chosen, "geometry", ["capakey"]),
    }


def overlay_intersection(staged_parcels: DataFrame, staged_zoning: DataFrame,
                         codes: Sequence[str] = RESIDENTIAL_CODES,
                         cell_size: float = OVERLAY_CELL,
                         keep: Sequence[str] = ("capakey",)) -> DataFrame:
    """Staged parcel pieces overlaid with staged residential zoning, one row per meeting pair.

    Left: valid, non-empty parcel pieces. Right: residential zoning pieces. Zone ids are not
    compared, so pieces staged for overlapping zones also pair. The shared piece is repaired if
    invalid. Columns: parcel_project_id, zoning_project_id, the parcel columns in ``keep``, hoofdcode,
    voorschriften, geometry.
    """
    left = (staged_parcels.filter(usable("geometry"))
            .select(F.col("project_id").alias("parcel_project_id"),
                    *keep, F.col("geometry").alias("_pgeom")))
    right = (filter_residential(staged_zoning, codes)
             .select(F.col("project_id").alias("zoning_project_id"),
                     "hoofdcode", "voorschriften", F.col("geometry").alias("_zgeom")))
    pairs = spatial_join(left, right, "_pgeom", "_zgeom", cell_size)
    return (with_once(pairs, "geometry", G.make_valid(G.intersection("_pgeom", "_zgeom")))
            .drop("_pgeom", "_zgeom"))


def overlay_candidates(staged_parcels: DataFrame, staged_zoning: DataFrame,
                       codes: Sequence[str] = RESIDENTIAL_CODES, min_area: float | None = 300.0,
                       per_zone: bool = False, area_filter: Column | None = None,
                       keep: Sequence[str] = ("capakey",)) -> DataFrame:
    """Overlay pieces in canonical multi form, before they are made distinct.

    With ``min_area`` only pieces strictly larger are kept; ``area_filter`` is any other test on
    the ``area`` column. Columns: [project_id,] the parcel columns in ``keep``, voorschriften,
    geometry, area.
    """
    cands = overlay_intersection(staged_parcels, staged_zoning, codes, keep=keep)
    cands = with_once(cands, "area", G.area("geometry"))
    if min_area is not None:
        cands = cands.filter(F.col("area") > F.lit(float(min_area)))
    if area_filter is not None:
        cands = cands.filter(area_filter)
    zone = [F.col("parcel_project_id").alias("project_id")] if per_zone else []
    cands = cands.select(*zone, *keep, "voorschriften", "geometry", "area")
    return with_once(cands, "geometry", G.canonical(G.multi("geometry"))).select(*cands.columns)


def vacant_candidates(staged_parcels: DataFrame, staged_zoning: DataFrame,
                      staged_buildings: DataFrame, codes: Sequence[str] = RESIDENTIAL_CODES,
                      min_area: float | None = 300.0, per_zone: bool = False,
                      area_filter: Column | None = None) -> DataFrame:
    """Distinct overlay pieces that meet no staged building piece (touching counts).

    Pieces are made distinct per (capakey, voorschriften, canonical geometry), and per parcel
    piece zone with ``per_zone``; nulls compare equal. Pieces sharing that key have the same
    shape and so the same outcome, so the distinct and the anti join are one aggregation. The area
    test runs first, which is safe since vacancy depends on geometry only, and it shrinks the
    join. Columns: [project_id,] capakey, voorschriften, geometry, area.
    """
    cands = overlay_candidates(staged_parcels, staged_zoning, codes, min_area, per_zone,
                               area_filter)
    keys = [c for c in cands.columns if c != "area"]
    built = staged_buildings.select(F.col("geometry").alias("_bgeom"))
    return group_unmatched(cands, built, keys, "geometry", "_bgeom", FINE_CELL,
                           [F.first("area").alias("area")])


def potential_building_grounds(staged_parcels: DataFrame, staged_zoning: DataFrame,
                               staged_buildings: DataFrame,
                               codes: Sequence[str] = RESIDENTIAL_CODES,
                               min_area: float | None = 300.0,
                               per_zone: bool = False,
                               area_filter: Column | None = None) -> DataFrame:
    """Vacant residential parcel pieces above ``min_area``, one row per distinct
    (capakey, voorschriften, geometry); with ``per_zone`` also per parcel piece zone id.

    Columns: [project_id,] capakey, voorschriften, geometry, area.
    """
    return vacant_candidates(staged_parcels, staged_zoning, staged_buildings, codes, min_area,
                             per_zone, area_filter)


def attach_zone_name(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner join of staged rows to their zone on project_id = id, adding naam."""
    names = zones.select(F.col("id").alias("_zid"), "naam")
    if fits(names, ZONE_BROADCAST_ROWS):
        names = F.broadcast(names)
    return staged.join(names, staged["project_id"] == names["_zid"]).drop("_zid")


def residential_zones(staged_zoning: DataFrame, zones: DataFrame,
                      codes: Sequence[str] = RESIDENTIAL_CODES) -> DataFrame:
    """Residential staged zoning pieces labelled with their zone's name, promoted to multi.

    No area, emptiness or validity test: points and lines stay, and repeated pieces stay
    repeated. Columns: naam, project_id, hoofdcode, voorschriften, geometry.
    """
    res = filter_residential(staged_zoning, codes)
    named = attach_zone_name(res, zones)
    return named.select("naam", "project_id", clean_code("hoofdcode").alias("hoofdcode"),
                        "voorschriften", G.multi("geometry").alias("geometry"))


def with_area_and_box(df: DataFrame, geometry_col: str = "geometry") -> DataFrame:
    b = G.bounds(geometry_col)
    return (df.withColumn("_b", b)
              .withColumns({"xmin": F.col("_b")[0], "ymin": F.col("_b")[1],
                            "xmax": F.col("_b")[2], "ymax": F.col("_b")[3]})
              .drop("_b"))
