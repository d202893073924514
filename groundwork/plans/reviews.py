"""Reviews around the screening: why parcels fell out, what changed since, and what is left.

Each job takes a session and the folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators import filters as FL
from groundwork.operators import lookups as LK
from groundwork.operators.coverage import coverage_faults
from groundwork.operators.similar_text import closest_texts
from groundwork.operators.spatial import group_matches, spatial_join
from groundwork.plans import screening as S
from groundwork.plans.jobs import _read, staged_clips

# Shared areas up to this many square metres are rounding noise along common edges.
NOISE_AREA = 1e-6

# Boundaries closer than this many metres count as lying on each other.
NOISE_DISTANCE = 1e-6

# Outcomes of explain_parcel_screening, from the first screening step to the last.
OUTCOMES = ("bad_geometry", "outside_zones", "not_residential", "built", "too_small", "ground")


def explain_parcel_screening(spark: SparkSession, data_dir: str, min_area: float = 300.0
                             ) -> DataFrame:
    """Per parcel key, the furthest screening step that any of its rows reaches.

    ``free_area`` is the key's largest residential piece without a building, null if none. Steps
    are numbered and combined by a maximum, so a key on very many rows is never gathered.
    """
    parcels = _read(spark, data_dir, "parcels").filter(F.col("capakey").isNotNull())
    _, zoning, buildings = staged_clips(spark, data_dir)
    staged = (S.clip_to_zones(parcels, _read(spark, data_dir, "zones"), "geometry", ["capakey"])
              .filter(G.area("geometry") > NOISE_AREA).checkpoint())
    cands = S.overlay_candidates(staged, zoning, min_area=NOISE_AREA)
    pieces = group_matches(cands, buildings.select(F.col("geometry").alias("_bgeom")),
                           ["capakey", "geometry"], "geometry", "_bgeom", S.FINE_CELL,
                           [F.first("area").alias("area")])
    no_area = F.lit(None).cast("double").alias("free_area")
    steps = (
        parcels.select("capakey", F.when(FL.usable("geometry"), 1).otherwise(0).alias("step"),
                       no_area)
        .unionByName(staged.select("capakey", F.lit(2).alias("step"), no_area))
        .unionByName(pieces.select(
            "capakey",
            F.when(F.col("_hit"), 3).when(F.col("area") <= min_area, 4).otherwise(5).alias("step"),
            F.when(~F.col("_hit"), F.col("area")).alias("free_area"))))
    names = F.array(*[F.lit(o) for o in OUTCOMES])
    return (steps.groupBy("capakey").agg(F.max("step").alias("step"),
                                         F.max("free_area").alias("free_area"))
            .select("capakey", names[F.col("step")].alias("outcome"), "free_area"))


def vacant_land_take_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential plots built on per month, and the plot area left at the month's end.

    A plot is taken up on the earliest survey date of a footprint that meets it. The row with a
    null month holds the plots never taken up.
    """
    parcels, zoning, _ = staged_clips(spark, data_dir)
    built = S.clip_to_zones(_read(spark, data_dir, "buildings"), _read(spark, data_dir, "zones"),
                            "shape", ["measured_on"])
    plots = group_matches(
        S.overlay_candidates(parcels, zoning), built.withColumnRenamed("geometry", "_bgeom"),
        ["capakey", "voorschriften", "geometry"], "geometry", "_bgeom", S.FINE_CELL,
        [F.first("area").alias("area"), F.min("measured_on").alias("taken")])
    never = spark.createDataFrame([(None, 0, 0.0)], "month date, n long, area double")
    months = (plots.select(F.trunc("taken", "month").alias("month"), F.lit(1).alias("n"), "area")
              .unionByName(never)
              .groupBy("month").agg(F.sum("n").alias("plots"), F.sum("area").alias("area")))
    # One row per calendar month, so the running total needs no partitioning.
    later = Window.orderBy(F.desc_nulls_first("month")).rowsBetween(Window.unboundedPreceding, -1)
    return months.select("month", "plots", "area",
                         F.coalesce(F.sum("area").over(later), F.col("area")).alias("area_left"))


def parcel_history_diff(
        spark: SparkSession, data_dir: str,
        before: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
        after: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Parcel shapes in force at only one of two moments, as old or new.

    A shape is a key with a canonical geometry, compared by a 256-bit hash, so geometries are not
    shuffled. Null keys and null geometries compare equal to themselves.
    """
    now = _read(spark, data_dir, "parcels").select(
        "capakey", "geometry", "updated_at", F.lit(None).cast("timestamp").alias("replaced_at"))
    archive = _read(spark, data_dir, "parcel_archive").select(*now.columns)

    def in_force(moment: dt.datetime):
        at = F.lit(moment)
        return ((F.col("updated_at") <= at)
                & (F.col("replaced_at").isNull() | (F.col("replaced_at") > at)))

    versions = (now.unionByName(archive)
                .withColumns({"_old": in_force(before), "_new": in_force(after)})
                .filter(F.col("_old") | F.col("_new")))
    both = [F.max("_old").alias("_old"), F.max("_new").alias("_new")]
    shapes = versions.select(
        "capakey", "_old", "_new", F.sha2(G.canonical("geometry"), 256).alias("_shape"),
        F.when(G.is_valid("geometry") & ~G.is_empty("geometry"), G.area("geometry")).alias("area"),
        G.bounds("geometry").alias("_box"))
    changed = (shapes.groupBy("capakey", "_shape")
               .agg(*both, F.first("area").alias("area"), F.first("_box").alias("_box"))
               .filter(F.col("_old") != F.col("_new")))
    keys = (versions.filter(F.col("capakey").isNotNull()).groupBy("capakey").agg(*both)
            .select("capakey", F.when(F.col("_old") & F.col("_new"), "moved")
                    .when(F.col("_new"), "added").otherwise("removed").alias("change")))
    return changed.join(keys, "capakey", "left").select(
        "capakey", F.when(F.col("_old"), "old").otherwise("new").alias("side"), "change", "area",
        *[F.col("_box")[i].alias(c) for i, c in enumerate(("xmin", "ymin", "xmax", "ymax"))])


def review_stored_grounds(spark: SparkSession, data_dir: str, min_area: float = 300.0
                          ) -> DataFrame:
    """Per stored building ground: still vacant residential land, or the first reason why not.

    ``residential_area`` is the largest area shared with one residential zoning polygon.
    """
    register = _read(spark, data_dir, "ground_register")
    usable = FL.usable("geometry")
    entries = register.filter(usable).select("entry_id", F.col("geometry").alias("_entry"))
    buildings = FL.filter_valid(_read(spark, data_dir, "buildings").select("shape"), "shape")
    built = (spatial_join(entries, buildings, "_entry", "shape", S.FINE_CELL)
             .select("entry_id", F.lit(True).alias("_built")).distinct())
    zoning = FL.filter_valid(FL.filter_residential(_read(spark, data_dir, "zoning"))
                             .select("hoofdcode", "geometry"))
    shared = (spatial_join(entries, zoning, "_entry", "geometry", S.OVERLAY_CELL)
              .groupBy("entry_id").agg(F.max(G.intersection_area("_entry", "geometry"))
                                       .alias("_shared")))
    keys = (_read(spark, data_dir, "parcels").select(F.col("capakey").alias("_key"))
            .dropna().distinct())
    area = F.coalesce("_shared", F.lit(0.0))
    status = (F.when(~F.col("_usable"), "bad_geometry")
              .when(F.col("capakey").isNotNull() & F.col("_key").isNull(), "parcel_gone")
              .when(F.col("_built"), "built")
              .when(area <= NOISE_AREA, "not_residential")
              .when(area <= min_area, "too_small").otherwise("vacant"))
    return (register.select("entry_id", "capakey", usable.alias("_usable"))
            .join(keys, F.col("capakey") == F.col("_key"), "left")
            .join(built, "entry_id", "left").join(shared, "entry_id", "left")
            .select("entry_id", status.alias("status"),
                    F.when(F.col("_usable"), area).alias("residential_area")))


def trace_parcel_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current parcels on the land of parcel keys that no longer exist, with the shared area.

    A gone key's last shape joins the usable geometries it held when it was last replaced. Shared
    pieces are cut to that shape before they are united, so a successor spread over the whole
    region gathers only what lies on the gone parcel.
    """
    parcels = _read(spark, data_dir, "parcels").filter(F.col("capakey").isNotNull())
    archive = _read(spark, data_dir, "parcel_archive").filter(F.col("capakey").isNotNull())
    gone = archive.join(parcels.select("capakey").distinct(), "capakey", "left_anti")
    last = (gone.groupBy("capakey", "replaced_at")
            .agg(F.collect_set(F.when(FL.usable("geometry"), F.col("geometry"))).alias("_shapes"))
            .groupBy("capakey").agg(F.max_by("_shapes", "replaced_at").alias("_shapes"))
            .select("capakey", G.union_all("_shapes").alias("_last")).checkpoint())
    current = FL.filter_valid(parcels).select(F.col("capakey").alias("successor"), "geometry")
    shared = (spatial_join(last, current, "_last", "geometry", S.FINE_CELL)
              .groupBy("capakey", "successor")
              .agg(G.union_area(F.collect_set(G.intersection("_last", "geometry")))
                   .alias("shared_area"))
              .filter(F.col("shared_area") > NOISE_AREA))
    total = G.area("_last")
    return last.join(shared, "capakey", "left").select(
        "capakey", "successor", F.coalesce("shared_area", F.lit(0.0)).alias("shared_area"),
        F.when(total > 0, F.coalesce("shared_area", F.lit(0.0)) / total).alias("share"))


def ground_street_frontage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each building ground's boundary on or in public-domain land.

    Street strips are cut to the ground's surroundings before they are united, so a long street
    is not carried whole to every ground beside it.
    """
    placeholder = F.col("capakey").eqNullSafe(F.lit(FL.PLACEHOLDER_CAPAKEY))
    grounds = (S.potential_building_grounds(*staged_clips(spark, data_dir))
               .filter(~placeholder).checkpoint())
    strips = (FL.filter_valid(_read(spark, data_dir, "parcels").filter(placeholder))
              .select(G.widen("geometry", NOISE_DISTANCE).alias("_strip")))
    box = G.bounds("geometry")
    near = G.clip_to_box("_strip", box[0] - 1, box[1] - 1, box[2] + 1, box[3] + 1)
    keys = ["capakey", "voorschriften", "geometry"]
    beside = (spatial_join(grounds, strips, "geometry", "_strip", S.FINE_CELL)
              .groupBy(*keys).agg(G.union_all(F.collect_set(near)).alias("_street"))
              .select(F.col("capakey").alias("_k"), F.col("voorschriften").alias("_v"),
                      F.col("geometry").alias("_g"),
                      G.boundary_within("geometry", "_street").alias("frontage")))
    same = (F.col("capakey").eqNullSafe(F.col("_k"))
            & F.col("voorschriften").eqNullSafe(F.col("_v")) & (F.col("geometry") == F.col("_g")))
    return grounds.join(beside, same, "left").select(
        "capakey", "voorschriften", "area", box[0].alias("xmin"), box[1].alias("ymin"),
        F.coalesce("frontage", F.lit(0.0)).alias("frontage"))


def suggest_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For requested zone names and logins that match nothing exactly, the stored ones most like them."""
    requests = _read(spark, data_dir, "project_requests")
    people = requests.select("first_name", "last_name").unionByName(
        _read(spark, data_dir, "people").select("first_name", "last_name"))

    def names(kind: str, df: DataFrame, name) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), name.alias("entered"))

    entered = names("zone", requests, F.col("naam")).unionByName(
        names("login", people, LK.login_of("first_name", "last_name")))
    stored = names("zone", _read(spark, data_dir, "zones"), F.col("naam")).unionByName(
        names("login", _read(spark, data_dir, "users"), F.col("user_name")))
    unknown = entered.distinct().join(stored, ["kind", "entered"], "left_anti")
    return closest_texts(unknown, stored, "entered", ["kind"])


def parcel_fabric_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land that two parcels claim and gaps that no parcel covers, over the whole cadastral layer."""
    parcels = FL.filter_valid(_read(spark, data_dir, "parcels").select("capakey", "geometry"))
    shapes = parcels.select("capakey", G.canonical("geometry").alias("geometry")).distinct()
    return coverage_faults(shapes, "capakey").withColumnRenamed("keys", "capakeys")
