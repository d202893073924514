"""Jobs about single building grounds: their surroundings and their history.

Each job takes a session and the folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators import filters as FL
from groundwork.operators.periods import merge_periods
from groundwork.operators.proximity import nearest_features
from groundwork.operators.spatial import box_pairs, group_matches, spatial_join
from groundwork.plans import screening as S
from groundwork.plans.jobs import _read, staged_clips
from groundwork.plans.reviews import NOISE_AREA, NOISE_DISTANCE
from groundwork.sources.warehouse import Warehouse


def nearest_footprint_to_grounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each building ground to the nearest building footprint, and which one it is.

    All versions of a footprint count, inside and outside the project zones. Infill plots have a
    neighbour a few metres away; remote ones are costly to connect.
    """
    grounds = (S.potential_building_grounds(*staged_clips(spark, data_dir))
               .withColumn("_ground", F.monotonically_increasing_id()).checkpoint())
    footprints = FL.filter_valid(_read(spark, data_dir, "buildings").select("oidn", "shape"), "shape")
    nearest = nearest_features(grounds, footprints, "_ground", "oidn", "geometry", "shape",
                               tolerance=NOISE_DISTANCE)
    box = G.bounds("geometry")
    return grounds.join(nearest, "_ground", "left").select(
        "capakey", "voorschriften", "area", box[0].alias("xmin"), box[1].alias("ymin"),
        F.when(F.col("distance") <= NOISE_DISTANCE, 0.0).otherwise(F.col("distance"))
        .alias("distance"), "oidn")


def parcel_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel shape with the time it was in force: capakey, geometry, since, until.

    ``until`` is null for the shapes of today. Archived versions that end before they begin were
    never in force.
    """
    now = _read(spark, data_dir, "parcels").select(
        "capakey", "geometry", F.col("updated_at").alias("since"),
        F.lit(None).cast("timestamp").alias("until"))
    earlier = _read(spark, data_dir, "parcel_archive").select(
        "capakey", "geometry", F.col("updated_at").alias("since"), F.col("replaced_at").alias("until"))
    return now.unionByName(earlier.filter(F.col("until") > F.col("since")))


def ground_vacancy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each parcel held a building ground, through all redrawn boundaries and new footprints.

    A piece of a parcel version is vacant from the day the version came into force until it is
    replaced or the first footprint on or against it was surveyed, whichever comes first. The
    periods of a parcel's pieces are then merged. Streets and parcels without a key are left out.
    """
    zones = _read(spark, data_dir, "zones")
    span = ["capakey", "since", "until"]
    versions = parcel_versions(spark, data_dir).filter(F.col("capakey") != FL.PLACEHOLDER_CAPAKEY)
    zoning = S.clip_to_zones(_read(spark, data_dir, "zoning"), zones, "geometry",
                             ["hoofdcode", "voorschriften"])
    built = S.clip_to_zones(_read(spark, data_dir, "buildings"), zones, "shape", ["measured_on"])
    pieces = group_matches(
        S.overlay_candidates(S.clip_to_zones(versions, zones, "geometry", span), zoning, keep=span),
        built.withColumnRenamed("geometry", "_bgeom"), [*span, "geometry"], "geometry", "_bgeom",
        S.FINE_CELL, [F.min("measured_on").alias("_built")])
    # Midnight UTC, whatever the session's time zone.
    built_at = F.timestamp_seconds(F.unix_date("_built").cast("long") * 86_400)
    vacant = pieces.select("capakey", "since", F.least("until", built_at).alias("until"))
    merged = merge_periods(vacant, "capakey", "since", "until")
    return merged.select("capakey", F.col("since").alias("vacant_from"),
                         F.col("until").alias("vacant_until"))


def _screen(spark: SparkSession, data_dir: str, parcels: DataFrame, buildings: DataFrame) -> DataFrame:
    """Building grounds for the given state of the parcels and buildings."""
    staged = S.stage_layers(buildings, _read(spark, data_dir, "zoning"), parcels,
                            _read(spark, data_dir, "zones"))
    return S.potential_building_grounds(staged["parcels"], staged["zoning"], staged["buildings"])


def _near(layer: DataFrame, geometry_col: str, shapes: DataFrame) -> DataFrame:
    """Distinct rows of a layer whose box meets the box of one of the shapes (column ``_shape``)."""
    return (box_pairs(layer, shapes, geometry_col, "_shape", S.FINE_CELL, any_size=True)
            .select(*layer.columns).distinct())


def _without_same(grounds: DataFrame, others: DataFrame) -> DataFrame:
    """Grounds of which no other one has the same key, regulations and land."""
    other = others.select(F.col("capakey").alias("_k"), F.col("voorschriften").alias("_v"),
                          F.col("geometry").alias("_g"), F.col("area").alias("_a"))
    shared = G.intersection_area("geometry", "_g")
    same = (spatial_join(grounds, other, "geometry", "_g", S.FINE_CELL)
            .filter(F.col("capakey").eqNullSafe(F.col("_k"))
                    & F.col("voorschriften").eqNullSafe(F.col("_v"))
                    & (F.col("area") + F.col("_a") - 2 * shared <= NOISE_AREA))
            .select(F.col("_ground").alias("_same")).distinct())
    return grounds.join(same, F.col("_ground") == F.col("_same"), "left_anti")


def update_building_grounds(
        spark: SparkSession, data_dir: str,
        since: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Bring an earlier screening up to date; the building grounds that came or must be withdrawn.

    The earlier grounds are stored as a table. What happened since is a set of shapes: parcels that
    were replaced or drawn anew, and footprints that arrived. Land that meets none of them is as it
    was, so only parcels near these shapes are screened again, against the footprints near those
    parcels, and compared with the earlier grounds there. The table of today's grounds is then written
    from the earlier one, less the withdrawn and with the added ones.
    """
    cut = F.lit(since)
    parcels, buildings = (_read(spark, data_dir, n) for n in ("parcels", "buildings"))
    replaced = (_read(spark, data_dir, "parcel_archive")
                .filter((F.col("updated_at") <= cut) & (F.col("replaced_at") > cut)))
    now = parcels.select("capakey", "geometry")
    wh = Warehouse.fresh(spark, "updated_grounds")
    wh.overwrite("earlier_grounds", _screen(
        spark, data_dir,
        parcels.filter(F.col("updated_at") <= cut).select(*now.columns)
        .unionByName(replaced.select(*now.columns)),
        buildings.filter(F.col("loaded_at") <= cut))
        .withColumn("_ground", F.monotonically_increasing_id()))
    earlier = wh.read("earlier_grounds")

    changed = (replaced.select("geometry")
               .unionByName(parcels.filter(F.col("updated_at") > cut).select("geometry"))
               .unionByName(buildings.filter(F.col("loaded_at") > cut)
                            .select(F.col("shape").alias("geometry")))
               .filter(FL.usable("geometry")).select(F.col("geometry").alias("_shape"))
               .distinct().checkpoint())
    touched = _near(now.filter(FL.usable("geometry")), "geometry", changed).checkpoint()
    around = _near(buildings.select("shape").filter(FL.usable("shape")), "shape",
                   touched.select(F.col("geometry").alias("_shape")))
    # Stored first, as a search for what is near reads its layer twice.
    again = _screen(spark, data_dir, touched, around).checkpoint()
    today = (_near(again, "geometry", changed)
             .withColumn("_ground", F.monotonically_increasing_id()).checkpoint())
    before = _near(earlier, "geometry", changed).checkpoint()
    added = _without_same(today, before).checkpoint()
    withdrawn = _without_same(before, today).checkpoint()
    wh.overwrite("grounds", earlier.join(withdrawn.select("_ground"), "_ground", "left_anti")
                 .drop("_ground").unionByName(added.drop("_ground")))
    changes = (added.withColumn("change", F.lit("added"))
               .unionByName(withdrawn.withColumn("change", F.lit("withdrawn"))))
    return S.with_area_and_box(changes).select(
        "change", "capakey", "voorschriften", "area", "xmin", "ymin", "xmax", "ymax")
