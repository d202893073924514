"""Screening runs that store their results, as jobs over a folder of input tables.

A run stages all zones into the staging tables, resolves the requesting person to an account and
then stores new building grounds and residential zones under that account. Each step records a
marker when it has finished; a run started again with the same name skips finished steps, and a
rerun step rewrites its own batch, so a run stopped at any point completes to the same tables as
an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundwork.functions import geometry as G
from groundwork.operators import filters as FL
from groundwork.operators import lookups as LK
from groundwork.operators.spatial import box_pairs, spatial_join
from groundwork.plans import screening as S
from groundwork.plans.jobs import _read, stage_all, staged_clips, staged_tables
from groundwork.sources import staging as ST
from groundwork.sources import store as SR
from groundwork.sources.located import BOX, write_located
from groundwork.sources.warehouse import Warehouse

# Statement time used by the jobs below, so that their stored rows are reproducible.
RUN_TIME = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

STEPS = ("stage", "ground_register", "residential_zones")


class RunStopped(RuntimeError):
    """Raised when a run is stopped on purpose after a step."""


# ---- who asks ---------------------------------------------------------------------------

def latest_requester(spark: SparkSession, data_dir: str) -> tuple[str | None, str | None]:
    """First and last name on the most recent request in analyze mode (one row)."""
    requests = _read(spark, data_dir, "project_requests")
    row = (requests.filter(LK.normalize_mode("mode") == "analyze")
                   .orderBy(F.desc("requested_at"), F.desc("request_id"))
                   .select("first_name", "last_name").first())
    return (row[0], row[1]) if row else (None, None)


def resolve_account(users: DataFrame, first_name: str | None, last_name: str | None,
                    prefix: str = LK.LOGIN_PREFIX) -> str | None:
    """Account id of one person: the smallest id holding the login exactly, or None."""
    person = users.sparkSession.createDataFrame(
        [(first_name, last_name)], "first_name string, last_name string")
    row = LK.resolve_user_ids(person, users, prefix).select("user_id").first()
    return row[0] if row else None


def analysis_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the zones named by analyze-mode requests, as distinct project_id."""
    requests = _read(spark, data_dir, "project_requests")
    names = requests.filter(LK.normalize_mode("mode") == "analyze").select("naam")
    ids = LK.lookup_project_ids(names, _read(spark, data_dir, "zones"))
    return ids.select("project_id").dropna().distinct()


# ---- steps ------------------------------------------------------------------------------

def _step_done(wh: Warehouse, step: str) -> bool:
    """Whether the step's marker was committed; a marker left half-written holds no row."""
    schema = T.StructType([T.StructField("step", T.StringType())])
    return wh.exists(f"_steps/{step}", schema) and not wh.read(f"_steps/{step}", schema).isEmpty()


def _mark_done(wh: Warehouse, step: str, written: int) -> None:
    marker = wh.spark.createDataFrame([(step, written)], "step string, written long")
    marker.coalesce(1).write.mode("overwrite").parquet(wh.path(f"_steps/{step}"))


def _written(wh: Warehouse, step: str) -> int:
    return int(wh.read(f"_steps/{step}").first()["written"])


def analyze(wh: Warehouse, staged_parcels: DataFrame, staged_zoning: DataFrame,
            staged_buildings: DataFrame, zones: DataFrame, users: DataFrame,
            first_name: str | None, last_name: str | None, prefix: str = LK.LOGIN_PREFIX,
            created_at=RUN_TIME, run: str = "run", stop_after: str | None = None
            ) -> dict[str, tuple[int, str | None]]:
    """Analyze mode: store grounds, then residential zones, under the person's account.

    Writes nothing when the login is unknown. Returns {target: (inserted rows, user id)}.
    """
    user_id = resolve_account(users, first_name, last_name, prefix)
    if user_id is None:
        return {"ground_register": (0, None), "residential_zones": (0, None)}
    out = {}
    if _step_done(wh, "ground_register"):
        out["ground_register"] = (_written(wh, "ground_register"), user_id)
    else:
        grounds = S.potential_building_grounds(staged_parcels, staged_zoning, staged_buildings)
        inserted = SR.store_building_grounds(wh, grounds, user_id, created_at,
                                             f"{run}-grounds")
        n = inserted.count()
        _mark_done(wh, "ground_register", n)
        out["ground_register"] = (n, user_id)
    if stop_after == "ground_register":
        raise RunStopped("stopped after storing building grounds")
    if _step_done(wh, "residential_zones"):
        out["residential_zones"] = (_written(wh, "residential_zones"), user_id)
    else:
        res = S.residential_zones(staged_zoning, zones)
        inserted = SR.store_residential_zones(wh, res, user_id, created_at, f"{run}-residential")
        n = inserted.count()
        _mark_done(wh, "residential_zones", n)
        out["residential_zones"] = (n, user_id)
    return out


def screen(spark: SparkSession, data_dir: str, wh: Warehouse, first_name: str | None,
           last_name: str | None, prefix: str = LK.LOGIN_PREFIX, created_at=RUN_TIME,
           run: str = "run", stop_after: str | None = None) -> DataFrame:
    """Stage all zones from the raw layers, then run analyze mode; rows written per table."""
    SR.load_register(wh, _read(spark, data_dir, "ground_register"))
    if not _step_done(wh, "stage"):
        stage_all(spark, data_dir, wh)
        _mark_done(wh, "stage", 0)
    if stop_after == "stage":
        raise RunStopped("stopped after staging")
    parcels, zoning, buildings = staged_tables(wh)
    stored = analyze(wh, parcels, zoning, buildings, _read(spark, data_dir, "zones"),
                     _read(spark, data_dir, "users"), first_name, last_name, prefix, created_at,
                     run, stop_after)
    counts = [(ST.STAGING_TABLE[layer], ST.read_staged(wh, ST.STAGING_TABLE[layer]).count())
              for layer in ("buildings", "zoning", "parcels")]
    counts += [(t, n) for t, (n, _) in stored.items()]
    return spark.createDataFrame(counts, "target string, written long")


# ---- jobs ---------------------------------------------------------------------------------

def analyze_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze mode for the person on the latest analyze request."""
    wh = Warehouse.fresh(spark, "analyze")
    SR.load_register(wh, _read(spark, data_dir, "ground_register"))
    first, last = latest_requester(spark, data_dir)
    stored = analyze(wh, *staged_clips(spark, data_dir), _read(spark, data_dir, "zones"),
                     _read(spark, data_dir, "users"), first, last)
    rows = [(t, n, u) for t, (n, u) in stored.items() if u is not None]
    return spark.createDataFrame(rows, "target string, inserted long, user_id string")


def screen_building_grounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full run from input files to stored tables for the latest analyze requester."""
    first, last = latest_requester(spark, data_dir)
    return screen(spark, data_dir, Warehouse.fresh(spark, "screen"), first, last)


def resume_screening_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after storing grounds, started again; its counts equal an unstopped run."""
    first, last = latest_requester(spark, data_dir)
    wh = Warehouse.fresh(spark, "resume")
    try:
        screen(spark, data_dir, wh, first, last, run="resume", stop_after="ground_register")
    except RunStopped:
        pass
    return screen(spark, data_dir, wh, first, last, run="resume")


def store_building_grounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """New building grounds inserted into a copy of the register under the latest requester."""
    wh = Warehouse.fresh(spark, "grounds")
    SR.load_register(wh, _read(spark, data_dir, "ground_register"))
    first, last = latest_requester(spark, data_dir)
    user_id = resolve_account(_read(spark, data_dir, "users"), first, last)
    grounds = S.potential_building_grounds(*staged_clips(spark, data_dir))
    inserted = SR.store_building_grounds(wh, grounds, user_id, RUN_TIME, "grounds")
    return inserted.select("capakey", "voorschriften", G.area("geometry").alias("area"),
                           "created_by", "created_at")


def store_residential_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential zone pieces inserted into a new residential-zone table."""
    wh = Warehouse.fresh(spark, "residential")
    first, last = latest_requester(spark, data_dir)
    user_id = resolve_account(_read(spark, data_dir, "users"), first, last)
    _, zoning, _ = staged_clips(spark, data_dir)
    res = S.residential_zones(zoning, _read(spark, data_dir, "zones"))
    inserted = SR.store_residential_zones(wh, res, user_id, RUN_TIME, "residential")
    return inserted.select("naam", "hoofdcode", "voorschriften",
                           G.area("geometry").alias("area"), "created_by", "created_at")


def insert_if_absent(spark: SparkSession, data_dir: str,
                     cutoff: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
                     ) -> DataFrame:
    """Register rows from ``cutoff`` on, inserted into the register as it was before."""
    reg = _read(spark, data_dir, "ground_register")
    before = F.col("created_at") < F.lit(cutoff)
    wh = Warehouse.fresh(spark, "insert")
    SR.ensure_table(wh, "ground_register", SR.REGISTER_SCHEMA)
    SR.write_batch(wh, "ground_register", reg.filter(before), "initial")
    target = SR.read_table(wh, "ground_register", SR.REGISTER_SCHEMA)
    batch = reg.filter(~before)
    new = SR.insert_if_absent(batch, target, SR.REGISTER_KEYS, pick=F.col("entry_id"))
    new = new.checkpoint()
    SR.write_batch(wh, "ground_register", new, "batch")
    return new.select("entry_id", "capakey")


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone stamped with the latest requester's account and the run time."""
    first, last = latest_requester(spark, data_dir)
    user_id = resolve_account(_read(spark, data_dir, "users"), first, last)
    stamped = FL.stamp_audit(_read(spark, data_dir, "zones"), user_id, RUN_TIME)
    return stamped.select("id", "created_by", "created_at")


# ---- staging writes -----------------------------------------------------------------------

def write_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged parcels of all zones, then the analysis zones' parcels written again (replace)."""
    wh = stage_all(spark, data_dir)
    zones = _read(spark, data_dir, "zones")
    ids = analysis_zones(spark, data_dir)
    batch = S.clip_to_zones(_read(spark, data_dir, "parcels"), FL.select_zones(zones, ids),
                            "geometry", ["capakey"])
    ST.write_staging(wh, "staged_parcels", batch, zones, ids, "replace")
    return (ST.read_staged(wh, "staged_parcels").groupBy("project_id")
              .agg(F.count(F.lit(1)).alias("pieces")))


def restage_project(spark: SparkSession, data_dir: str, mode: str = "replace") -> DataFrame:
    """The analysis zones staged again after a full staging; counts per layer and zone."""
    wh = stage_all(spark, data_dir)
    ids = analysis_zones(spark, data_dir)
    stage_all(spark, data_dir, wh, ids, mode)
    return ST.staging_summary(wh, ids).select("layer", "project_id", "pieces")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id checks of each staging table after a full staging and an appended restage."""
    wh = stage_all(spark, data_dir)
    stage_all(spark, data_dir, wh, analysis_zones(spark, data_dir), "append")
    frames = [ST.read_staged(wh, t).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids")).select(
        F.lit(t).alias("table_name"), "*") for t in ST.STAGING_SCHEMAS]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def find_staging_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose zone no longer exists, checked against the current zones."""
    wh = stage_all(spark, data_dir)
    zones = _read(spark, data_dir, "zones")
    frames = [ST.find_orphans(ST.read_staged(wh, table), zones)
              .select(F.lit(layer).alias("layer"), "id", "project_id")
              for layer, table in ST.STAGING_TABLE.items()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def write_grounds_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building grounds written to a folder split by cadastral division, read back per division.

    A division's rows are brought together first, or every task would write a file for each division.
    """
    grounds = S.potential_building_grounds(*staged_clips(spark, data_dir))
    division = F.coalesce(F.substring("capakey", 1, 5), F.lit("none"))
    rows = grounds.select("capakey", "voorschriften", "geometry", "area",
                          division.alias("division"))
    wh = Warehouse.fresh(spark, "handover")
    path = wh.path("building_grounds")
    # Rebalancing also splits a very large division, but Spark leaves it out when adaptive execution is off.
    together = rows.repartition("division").hint("rebalance", "division")
    together.write.mode("overwrite").partitionBy("division").parquet(path)
    schema = T.StructType([T.StructField("capakey", T.StringType()),
                           T.StructField("voorschriften", T.StringType()),
                           T.StructField("geometry", T.BinaryType()),
                           T.StructField("area", T.DoubleType()),
                           T.StructField("division", T.StringType())])
    back = spark.read.schema(schema).parquet(path)
    return back.groupBy("division").agg(F.count(F.lit(1)).alias("rows"),
                                        F.sum("area").alias("area"))


def incremental_rescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a rerun inserts after restaging only the zones met by newer parcels or footprints.

    The first run uses the layers as of the median update time; the rerun restages the zones
    that a newer parcel or footprint row meets. Both runs store building grounds and residential
    zones, and the grounds that the rerun adds are returned.
    """
    parcels = _read(spark, data_dir, "parcels")
    buildings = _read(spark, data_dir, "buildings")
    zoning = _read(spark, data_dir, "zoning")
    zones = _read(spark, data_dir, "zones")
    since = parcels.agg(F.percentile_approx(F.unix_micros("updated_at"), 0.5)).first()[0]
    since_ts = F.timestamp_micros(F.lit(since))
    wh = Warehouse.fresh(spark, "incremental")
    SR.load_register(wh, _read(spark, data_dir, "ground_register"))
    first, last = latest_requester(spark, data_dir)
    user_id = resolve_account(_read(spark, data_dir, "users"), first, last)

    def run(parcels: DataFrame, buildings: DataFrame, ids: DataFrame | None, name: str):
        staged = S.stage_layers(buildings, zoning, parcels, zones, ids)
        for layer, table in ST.STAGING_TABLE.items():
            ST.write_staging(wh, table, staged[layer], zones, ids, "replace")
        p, z, b = staged_tables(wh)
        inserted = SR.store_building_grounds(wh, S.potential_building_grounds(p, z, b), user_id,
                                             RUN_TIME, f"{name}-grounds")
        SR.store_residential_zones(wh, S.residential_zones(z, zones), user_id, RUN_TIME,
                                   f"{name}-residential")
        return inserted

    run(parcels.filter(F.col("updated_at") <= since_ts),
        buildings.filter(F.col("loaded_at") <= since_ts), None, "first")
    newer = (parcels.filter(F.col("updated_at") > since_ts).select("geometry")
             .unionByName(buildings.filter(F.col("loaded_at") > since_ts)
                          .select(F.col("shape").alias("geometry"))))
    met = spatial_join(FL.filter_valid(newer), S.zone_geometries(zones), "geometry", "_zone",
                       S.ZONE_CELL, right_key="project_id")
    wh.overwrite("changed_zones", met.select("project_id").distinct())
    inserted = run(parcels, buildings, wh.read("changed_zones"), "rerun")
    return inserted.select("capakey", "voorschriften", G.area("geometry").alias("area"))


def screen_requested_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off the request log: screen each requested zone under its requester's account.

    A zone's request is its earliest analyze request with a known zone and account. Only zones
    with one are staged. A ground found in several zones goes to the earliest request. New grounds
    and the zones' residential pieces are stored with the request's account and time; the grounds
    inserted are returned with their request.
    """
    zones = _read(spark, data_dir, "zones")
    resolved = LK.resolve_requests(_read(spark, data_dir, "project_requests"), zones,
                                   _read(spark, data_dir, "users"))
    valid = resolved.filter((F.col("mode_norm") == "analyze") & F.col("project_id").isNotNull()
                            & F.col("user_id").isNotNull())
    wh = Warehouse.fresh(spark, "requested")
    wh.overwrite("requests", valid.groupBy("project_id").agg(
        F.min(F.struct(F.col("requested_at").alias("created_at"), "request_id",
                       F.col("user_id").alias("created_by"))).alias("request")))
    requests = wh.read("requests")
    SR.load_register(wh, _read(spark, data_dir, "ground_register"))
    stage_all(spark, data_dir, wh, requests.select("project_id"))
    parcels, zoning, buildings = staged_tables(wh)

    grounds = S.potential_building_grounds(parcels, zoning, buildings, per_zone=True)
    asked = (grounds.join(requests, "project_id")
             .groupBy("capakey", "voorschriften", "geometry").agg(F.min("request").alias("request"))
             .select("capakey", "voorschriften", "geometry", "request.*"))
    inserted = SR.insert_grounds(wh, asked, "requested-grounds")
    pieces = S.residential_zones(zoning, zones).join(requests, "project_id")
    SR.insert_residential(wh, pieces.select("naam", "hoofdcode", "voorschriften", "geometry",
                                            "request.*"),
                          "requested-residential", ["created_at", "request_id"])
    return inserted.select("request_id", "capakey", "voorschriften",
                           G.area("geometry").alias("area"), "created_by", "created_at")


def quarantine_bad_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each layer split into clean rows and quarantined rows with a reason, both written.

    A row is quarantined when its geometry is null, empty or invalid (the first that applies).
    Clean rows are written unchanged per layer; quarantined rows keep their columns plus the
    reason. Returns the quarantined rows' layer, identifier as text and reason.
    """
    from groundwork.plans.reports import IDENT
    from groundwork.sources.layers import GEOMETRY_COLUMN, SPATIAL_LAYERS
    wh = Warehouse.fresh(spark, "quarantine")
    out = []
    for layer in SPATIAL_LAYERS:
        g = F.col(GEOMETRY_COLUMN[layer])
        rows = _read(spark, data_dir, layer)
        reason = (F.when(g.isNull(), "null").when(G.is_empty(g), "empty")
                   .when(~G.is_valid(g), "invalid"))
        marked = rows.withColumn("reason", reason).checkpoint()
        marked.filter(F.col("reason").isNull()).drop("reason").write.parquet(
            wh.path(f"clean/{layer}"))
        bad = marked.filter(F.col("reason").isNotNull())
        bad.write.parquet(wh.path(f"quarantine/{layer}"))
        out.append(wh.read(f"quarantine/{layer}").select(
            F.lit(layer).alias("layer"), F.col(IDENT[layer]).cast("string").alias("ident"),
            "reason"))
    return out[0].unionByName(out[1]).unionByName(out[2]).unionByName(out[3])


def register_vs_fresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh building grounds against the stored register: both, new and register_only.

    Keys are capakey, voorschriften and the canonical multi-geometry; a key with a null part
    matches nothing. Counts and summed planar areas per status.
    """
    fresh = S.potential_building_grounds(*staged_clips(spark, data_dir))
    reg = _read(spark, data_dir, "ground_register")

    def keyed(df: DataFrame, tag: str) -> DataFrame:
        k = G.canonical(G.multi("geometry"))
        full = F.col("capakey").isNotNull() & F.col("voorschriften").isNotNull()
        return df.select(F.when(full, F.sha2(F.concat_ws(
            "\u0001", "capakey", "voorschriften", F.base64(k)), 256)).alias(f"_{tag}"),
            G.area("geometry").alias("area"))

    f, r = keyed(fresh, "f").checkpoint(), keyed(reg, "r")
    rkeys = r.select(F.col("_r").alias("_rk")).dropna().distinct()
    fkeys = f.select(F.col("_f").alias("_fk")).dropna().distinct()
    fresh_status = f.join(rkeys, f["_f"] == rkeys["_rk"], "left").select(
        F.when(F.col("_rk").isNotNull(), "both").otherwise("new").alias("status"), "area")
    reg_only = r.join(fkeys, r["_r"] == fkeys["_fk"], "left_anti").select(
        F.lit("register_only").alias("status"), "area")
    counted = fresh_status.unionByName(reg_only).groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("area").alias("area"))
    statuses = spark.createDataFrame([("both",), ("new",), ("register_only",)], "status string")
    return statuses.join(counted, "status", "left").select(
        "status", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("area", F.lit(0.0)).alias("area"))


def _fingerprint(df: DataFrame) -> tuple:
    """Equal for tables that hold the same rows equally often, in any order."""
    row = F.xxhash64(*df.columns)
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first())


def write_layers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source layers with nearby rows together; rows that each zone's screening may need.

    Once written this way, ``groundwork.sources.located.read_near`` reads the surroundings of one zone
    without touching the rest of the layer. What was written is compared with the input first.
    """
    wh = Warehouse.fresh(spark, "located")
    zones = S.zone_geometries(_read(spark, data_dir, "zones"))
    counts = None
    for name in ("buildings", "zoning", "parcels"):
        layer = _read(spark, data_dir, name)
        write_located(wh, name, layer)
        written = wh.read(name)
        if _fingerprint(written.select(*layer.columns)) != _fingerprint(layer):
            raise RuntimeError(f"{name}: the rows written differ from the rows read")
        near = (box_pairs(written.select(*BOX), zones, BOX, "_zone", S.ZONE_CELL, "project_id")
                .groupBy("project_id").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("layer"), "project_id", "rows"))
        counts = near if counts is None else counts.unionByName(near)
    return counts
