"""Reports over the input layers and the screening results.

Each function takes a SparkSession and the folder of input tables and returns a DataFrame; none
of them writes. They check data quality before a screening run (keys, codes, geometry defects,
conflicting names and logins), profile the layers, and summarise building grounds and
residential land per zone, code, regulation or parcel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators import filters as FL
from groundwork.operators import lookups as LK
from groundwork.operators.spatial import box_pairs, fits, spatial_join
from groundwork.operators.components import connected_components
from groundwork.operators.union import cell_unions, union_area
from groundwork.plans import screening as S
from groundwork.plans.jobs import _read, staged_clips
from groundwork.sources.layers import GEOMETRY_COLUMN, LAMBERT72, SPATIAL_LAYERS
from groundwork.sources.layers import set_srid as label_srid
from groundwork.sources.warehouse import Warehouse

# Identifier of a row of each spatial layer, as text.
IDENT = {"zones": "id", "parcels": "capakey", "zoning": "hoofdcode", "buildings": "oidn"}

# Cadastral parcel key: division (5 digits), section letter, number (4 digits), '/',
# bis number (2 digits), exponent letter, power (3 digits).
CAPAKEY_PATTERN = r"^[0-9]{5}[A-Z][0-9]{4}/[0-9]{2}[A-Z][0-9]{3}\z"

# A clean zoning main code: exactly four ASCII digits.
CODE_PATTERN = r"^[0-9]{4}\z"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _division(capakey: str = "capakey"):
    return F.substring(F.col(capakey), 1, 5)


# ---- reference SQL (DuckDB dialect) for queries that need no geometry ----------------------

# Every zone id.
LIST_PROJECT_IDS_SQL = "SELECT id FROM zones"

# Distinct requested names with the smallest id of a zone of exactly that name.
LOOKUP_PROJECT_IDS_SQL = """
SELECT r.naam, min(z.id) AS project_id
FROM (SELECT DISTINCT naam FROM project_requests) r
LEFT JOIN zones z ON z.naam = r.naam
GROUP BY r.naam
"""

# Register rows whose key no parcels row carries exactly.
REGISTER_STALE_ENTRIES_SQL = """
SELECT entry_id, capakey, created_by, created_at
FROM ground_register g
WHERE capakey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parcels p WHERE p.capakey = g.capakey)
"""

# Logins held by two or more accounts.
LOGIN_CONFLICTS_SQL = """
SELECT user_name, count(*) AS accounts, list_sort(list(id)) AS ids, min(id) AS chosen_id
FROM users
WHERE user_name IS NOT NULL
GROUP BY user_name
HAVING count(*) >= 2
"""

# Parcel keys on at least one per cent of all parcel rows.
APPROX_HEAVY_PARCEL_KEYS_SQL = """
SELECT capakey, count(*) AS rows
FROM parcels
WHERE capakey IS NOT NULL
GROUP BY capakey
HAVING count(*) >= 0.01 * (SELECT count(*) FROM parcels)
"""

# Zoning codes that are not four ASCII digits, with their issue and row count.
VALIDATE_ZONING_CODES_SQL = """
SELECT hoofdcode,
       CASE WHEN hoofdcode IS NULL THEN 'null'
            WHEN regexp_full_match(rtrim(hoofdcode, ' '), '[0-9]{4}') THEN 'trailing_blank'
            WHEN regexp_full_match(hoofdcode, '[0-9]{1,3}') THEN 'short'
            ELSE 'format' END AS issue,
       count(*) AS rows
FROM zoning
WHERE hoofdcode IS NULL OR NOT regexp_full_match(hoofdcode, '[0-9]{4}')
GROUP BY hoofdcode
"""


# ---- simple operators as jobs ------------------------------------------------------------

def list_project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.list_project_ids(_read(spark, data_dir, "zones"))


def lookup_project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested zone names (distinct, null once) mapped to the smallest zone id of that name."""
    names = _read(spark, data_dir, "project_requests").select("naam").distinct()
    return LK.lookup_project_ids(names, _read(spark, data_dir, "zones")).select(
        "naam", "project_id")


def select_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones named by requests in analyze mode."""
    requests = _read(spark, data_dir, "project_requests")
    analyze = requests.filter(LK.normalize_mode("mode") == "analyze").select("naam")
    ids = LK.lookup_project_ids(analyze, _read(spark, data_dir, "zones")).select("project_id")
    return FL.select_zones(_read(spark, data_dir, "zones"), ids).select("id", "naam")


def filter_residential(spark: SparkSession, data_dir: str) -> DataFrame:
    zoning = FL.filter_residential(_read(spark, data_dir, "zoning"))
    return S.with_area_and_box(zoning).select("hoofdcode", "voorschriften",
                                              "xmin", "ymin", "xmax", "ymax")


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = FL.filter_valid(_read(spark, data_dir, "parcels"))
    return kept.select("capakey", G.area("geometry").alias("area"))


def filter_min_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.filter_min_area(_read(spark, data_dir, "parcels")).select("capakey", "area")


def format_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.format_user_names(_read(spark, data_dir, "people")).select("person_id", "user_name")


def resolve_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = LK.resolve_user_ids(_read(spark, data_dir, "people"), _read(spark, data_dir, "users"))
    return resolved.select("person_id", "user_name", "user_id")


def set_srid(spark: SparkSession, data_dir: str, srid: int = LAMBERT72) -> DataFrame:
    zones = _read(spark, data_dir, "zones").withColumn("_before", F.col("geometry"))
    labelled = label_srid(zones, srid)
    return labelled.select("id", "srid",
                           (F.col("geometry") == F.col("_before")).alias("same_coordinates"))


def distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels once per key and shape; area and box are null where there is no land."""
    parcels = _read(spark, data_dir, "parcels").select("capakey", "geometry")
    groups = FL.distinct_features(parcels, ["capakey"], "geometry", count_col="copies")
    area = F.when(~G.is_empty("geometry"), G.area("geometry"))
    out = S.with_area_and_box(groups.withColumn("area", area))
    return out.select("capakey", "area", "xmin", "ymin", "xmax", "ymax", "copies")


def repair_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of parcels, zoning and buildings whose geometry is invalid, after repair."""
    frames = []
    for layer in ("parcels", "zoning", "buildings"):
        geom = GEOMETRY_COLUMN[layer]
        rows = _read(spark, data_dir, layer)
        bad = rows.filter(F.col(geom).isNotNull() & ~G.is_valid(geom))
        fixed = bad.select(F.col(IDENT[layer]).cast("string").alias("ident"),
                           G.make_valid(geom).alias("_fixed"))
        frames.append(fixed.select(F.lit(layer).alias("layer"), "ident",
                                   G.area("_fixed").alias("area"),
                                   G.num_polygons("_fixed").alias("parts"),
                                   G.is_valid("_fixed").alias("valid")))
    return _union_all(frames)


def promote_to_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = _read(spark, data_dir, "parcels")
    promoted = parcels.withColumn("_out", G.multi("geometry"))
    return promoted.select("capakey", G.type_name("geometry").alias("type_in"),
                           G.type_name("_out").alias("type_out"),
                           G.num_parts("_out").alias("parts"))


def normalize_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each register entry with the smallest entry id of an equal (canonical) geometry."""
    reg = _read(spark, data_dir, "ground_register")
    keyed = reg.select("entry_id", G.canonical("geometry").alias("_k"))
    groups = keyed.groupBy("_k").agg(F.min("entry_id").alias("group_id"))
    return keyed.join(groups, "_k").select("entry_id", "group_id")


def geometry_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for layer in SPATIAL_LAYERS:
        g = F.col(GEOMETRY_COLUMN[layer])
        rows = _read(spark, data_dir, layer).select(g.alias("g"))
        b = G.bounds("g")
        typed = rows.select(
            F.when(F.col("g").isNull(), "NULL").when(G.is_empty("g"), "EMPTY")
             .otherwise(G.type_name("g")).alias("geom_type"),
            G.num_vertices("g").alias("nv"),
            F.greatest(b[2] - b[0], b[3] - b[1]).alias("side"))
        frames.append(typed.groupBy("geom_type").agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("nv").cast("bigint").alias("max_vertices"),
            F.max("side").alias("max_side")).select(F.lit(layer).alias("layer"), "*"))
    return _union_all(frames)


# ---- data quality ------------------------------------------------------------------------

def validate_capakey_format(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = _read(spark, data_dir, "parcels")
    k = F.col("capakey")
    stripped = LK.strip(k)
    issue = (F.when(k.isNull(), "null")
              .when(k.rlike(CAPAKEY_PATTERN),
                    F.when(k == FL.PLACEHOLDER_CAPAKEY, "placeholder"))
              .when(stripped.rlike(CAPAKEY_PATTERN), "blank")
              .when(F.upper(stripped).rlike(CAPAKEY_PATTERN), "case")
              .otherwise("format"))
    return parcels.select("capakey", issue.alias("issue")).filter(F.col("issue").isNotNull())


def validate_zoning_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    zoning = _read(spark, data_dir, "zoning")
    c = F.col("hoofdcode")
    issue = (F.when(c.isNull(), "null")
              .when(c.rlike(CODE_PATTERN), F.lit(None))
              .when(FL.clean_code(c).rlike(CODE_PATTERN), "trailing_blank")
              .when(c.rlike(r"^[0-9]{1,3}$"), "short")
              .otherwise("format"))
    return (zoning.select("hoofdcode", issue.alias("issue"))
                  .filter(F.col("issue").isNotNull())
                  .groupBy("hoofdcode", "issue").agg(F.count(F.lit(1)).alias("rows")))


def geometry_issue(g) -> F.Column:
    """First defect of a geometry: null, empty, invalid, non_areal; else ok."""
    return (F.when(g.isNull(), "null")
             .when(G.is_empty(g), "empty")
             .when(~G.is_valid(g), "invalid")
             .when(G.has_lower_dimension(g), "non_areal")
             .otherwise("ok"))


def validate_layer_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for layer in SPATIAL_LAYERS:
        g = F.col(GEOMETRY_COLUMN[layer])
        rows = _read(spark, data_dir, layer).select(geometry_issue(g).alias("issue"))
        counted = rows.groupBy("issue").agg(F.count(F.lit(1)).alias("rows"))
        total = Window.partitionBy()
        frames.append(counted.select(
            F.lit(layer).alias("layer"), "issue", "rows",
            (F.col("rows") / F.sum("rows").over(total)).alias("share")))
    return _union_all(frames)


def zone_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = _read(spark, data_dir, "zones").filter(F.col("naam").isNotNull())
    folded = zones.withColumn("folded", F.lower(LK.strip("naam")))
    return (folded.groupBy("folded").agg(
                F.count(F.lit(1)).alias("zones"),
                F.array_sort(F.collect_list("id")).alias("ids"),
                F.count_distinct("naam").alias("variants"),
                F.min("id").alias("first_id"))
            .filter(F.col("zones") >= 2))


def login_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    users = _read(spark, data_dir, "users").filter(F.col("user_name").isNotNull())
    return (users.groupBy("user_name").agg(
                F.count(F.lit(1)).alias("accounts"),
                F.array_sort(F.collect_list("id")).alias("ids"),
                F.min("id").alias("chosen_id"))
            .filter(F.col("accounts") >= 2))


def people_resolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _read(spark, data_dir, "people")
    users = _read(spark, data_dir, "users")
    resolved = LK.resolve_user_ids(people, users)
    lowered = (users.filter(F.col("user_name").isNotNull())
                    .select(F.lower("user_name").alias("_lower")).distinct())
    joined = resolved.join(lowered, F.lower(F.col("user_name")) == F.col("_lower"), "left")
    status = (F.when(F.col("first_name").isNull() | F.col("last_name").isNull(), "null_name")
               .when(F.col("user_id").isNotNull(), "resolved")
               .when(F.col("_lower").isNotNull(), "case_only")
               .otherwise("unknown"))
    return joined.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def resolve_project_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    res = LK.resolve_requests(_read(spark, data_dir, "project_requests"),
                              _read(spark, data_dir, "zones"), _read(spark, data_dir, "users"))
    return res.select("request_id", "mode_norm", "project_id", "user_id")


def request_activity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    res = LK.resolve_requests(_read(spark, data_dir, "project_requests"),
                              _read(spark, data_dir, "zones"), _read(spark, data_dir, "users"))
    return res.groupBy("user_id", "mode_norm").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("project_id").alias("known_zone"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"))


# ---- parcels and buildings ---------------------------------------------------------------

def repeated_capakey_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = _read(spark, data_dir, "parcels").filter(F.col("capakey").isNotNull())
    keyed = parcels.select("capakey", G.canonical("geometry").alias("_k"),
                           F.when(G.is_valid("geometry"), G.area("geometry")).alias("_a"))
    return (keyed.groupBy("capakey").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("_k").alias("shapes"),
                F.coalesce(F.sum("_a"), F.lit(0.0)).alias("area"))
            .filter(F.col("rows") >= 2))


def declared_vs_geometric_area(spark: SparkSession, data_dir: str, limit: float = 0.02
                               ) -> DataFrame:
    parcels = (_read(spark, data_dir, "parcels")
               .filter(F.col("area_declared").isNotNull())
               .filter(FL.usable("geometry"))
               .withColumn("area", G.area("geometry")))
    rel = F.when(F.col("area") != 0,
                 (F.col("area_declared") - F.col("area")) / F.col("area"))
    return (parcels.withColumn("rel_diff", rel)
                   .filter((F.col("area") == 0) | (F.abs("rel_diff") > F.lit(limit)))
                   .select("capakey", "area_declared", "area", "rel_diff"))


def latest_buildings(buildings: DataFrame) -> DataFrame:
    """One row per oidn: the row with the greatest loaded_at (copies share it).

    A max_by aggregation combines map-side, so an object id with many deliveries never forms one
    large group in a single task.
    """
    cols = [c for c in buildings.columns if c != "oidn"]
    return (buildings.groupBy("oidn")
                     .agg(F.max_by(F.struct(*cols), "loaded_at").alias("_r"))
                     .select("oidn", "_r.*"))


def latest_building_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_buildings(_read(spark, data_dir, "buildings"))
    area = F.when(FL.usable("shape"), G.area("shape"))
    return latest.select("oidn", "loaded_at", "measured_on", "building_type",
                         area.alias("area"))


def building_density_grid(spark: SparkSession, data_dir: str, cell: float = 100.0
                          ) -> DataFrame:
    latest = latest_buildings(_read(spark, data_dir, "buildings")).filter(FL.usable("shape"))
    b = G.bounds("shape")
    cells = latest.select(
        F.floor((b[0] + b[2]) / 2 / cell).alias("cell_x"),
        F.floor((b[1] + b[3]) / 2 / cell).alias("cell_y"),
        G.area("shape").alias("_a"))
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("buildings"),
                                                 F.sum("_a").alias("built_area"))


def zone_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = (_read(spark, data_dir, "parcels").filter(FL.usable("geometry"))
               .select("capakey", "geometry"))
    zones = S.zone_geometries(_read(spark, data_dir, "zones"))
    pairs = spatial_join(parcels, zones, "geometry", "_zone", S.ZONE_CELL, right_key="project_id")
    return pairs.select("capakey", "project_id", G.covers("_zone", "geometry").alias("inside"))


def overlapping_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = _read(spark, data_dir, "zones")
    a = zones.select(F.col("id").alias("id_a"), F.col("naam").alias("naam_a"),
                     F.col("geometry").alias("_ga"))
    b = zones.select(F.col("id").alias("id_b"), F.col("naam").alias("naam_b"),
                     F.col("geometry").alias("_gb"))
    pairs = box_pairs(a, b, "_ga", "_gb", 1000.0).filter(F.col("id_a") < F.col("id_b"))
    return (pairs.withColumn("overlap_area", G.intersection_area("_ga", "_gb"))
                 .filter(F.col("overlap_area") > 0)
                 .select("id_a", "id_b", "naam_a", "naam_b", "overlap_area"))


def buildings_crossing_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    buildings = (_read(spark, data_dir, "buildings").filter(FL.usable("shape"))
                 .select("oidn", "loaded_at", "shape"))
    parcels = (_read(spark, data_dir, "parcels").filter(FL.usable("geometry"))
               .filter(F.col("capakey").isNotNull()
                       & (F.col("capakey") != FL.PLACEHOLDER_CAPAKEY))
               .select("capakey", "geometry"))
    pairs = spatial_join(buildings, parcels, "shape", "geometry", S.FINE_CELL)
    crossing = pairs.filter(G.intersection_area("shape", "geometry") > 0)
    return (crossing.groupBy("oidn", "loaded_at").agg(
                F.count_distinct("capakey").alias("parcels"),
                F.min("capakey").alias("first_key"), F.max("capakey").alias("last_key"))
            .filter(F.col("parcels") >= 2))


def parcel_zoning_split(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = (_read(spark, data_dir, "parcels").filter(F.col("capakey").isNotNull())
               .filter(FL.usable("geometry")).select("capakey", "geometry"))
    zoning = (_read(spark, data_dir, "zoning").filter(F.col("hoofdcode").isNotNull())
              .filter(FL.usable("geometry"))
              .select(FL.clean_code("hoofdcode").alias("code"), F.col("geometry").alias("_z")))
    pairs = spatial_join(parcels, zoning, "geometry", "_z", S.OVERLAY_CELL)
    met = (pairs.filter(G.intersection_area("geometry", "_z") > 0)
                .select("capakey", "code").distinct())
    return (met.groupBy("capakey").agg(F.count(F.lit(1)).alias("codes"),
                                       F.array_sort(F.collect_list("code")).alias("code_list"))
               .filter(F.col("codes") >= 2))


def zoning_code_area(spark: SparkSession, data_dir: str) -> DataFrame:
    zoning = _read(spark, data_dir, "zoning")
    ok = FL.usable("geometry")
    rows = zoning.select(FL.clean_code("hoofdcode").alias("hoofdcode"), ok.alias("_ok"),
                         F.when(ok, G.area("geometry")).alias("_a"))
    return rows.groupBy("hoofdcode").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_ok").alias("valid_rows"),
        F.coalesce(F.sum("_a"), F.lit(0.0)).alias("area"),
    ).withColumn("residential", FL.is_residential("hoofdcode"))


def approx_heavy_parcel_keys(spark: SparkSession, data_dir: str, share: float = 0.01
                             ) -> DataFrame:
    """Keys holding at least ``share`` of all parcel rows, with their row counts.

    Counts are exact (a map-side combined count per key); only the keys above the share are
    returned.
    """
    parcels = _read(spark, data_dir, "parcels").select("capakey")
    counts = parcels.groupBy("capakey").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("_one", F.lit(1))
    # One row by construction (a single group), so broadcasting it is bounded.
    total = counts.groupBy("_one").agg(F.sum("rows").alias("_total"))
    return (counts.filter(F.col("capakey").isNotNull()).join(F.broadcast(total), "_one")
                  .filter(F.col("rows") >= F.lit(share) * F.col("_total"))
                  .select("capakey", "rows"))


# ---- the register -------------------------------------------------------------------------

def register_stale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _read(spark, data_dir, "ground_register").filter(F.col("capakey").isNotNull())
    keys = _read(spark, data_dir, "parcels").select(F.col("capakey").alias("_k")).distinct()
    return (reg.join(keys, reg["capakey"] == keys["_k"], "left_anti")
               .select("entry_id", "capakey", "created_by", "created_at"))


def register_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = (_read(spark, data_dir, "ground_register")
           .filter(F.col("capakey").isNotNull() & F.col("voorschriften").isNotNull()))
    keyed = reg.withColumn("_k", G.canonical("geometry"))
    return (keyed.groupBy("capakey", "voorschriften", "_k").agg(
                F.min("entry_id").alias("first_entry_id"),
                F.count(F.lit(1)).alias("rows"),
                F.min("created_at").alias("first_created_at"))
            .filter(F.col("rows") >= 2)
            .select("first_entry_id", "rows", "first_created_at"))


# ---- staged pieces ------------------------------------------------------------------------

def attach_zone_name(spark: SparkSession, data_dir: str) -> DataFrame:
    _, zoning, _ = staged_clips(spark, data_dir)
    named = S.attach_zone_name(zoning, _read(spark, data_dir, "zones"))
    return named.groupBy("project_id", "naam").agg(F.count(F.lit(1)).alias("pieces"))


def public_domain_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels, _, _ = staged_clips(spark, data_dir)
    a = G.area("geometry")
    out = parcels.groupBy("project_id").agg(
        F.sum(a).alias("parcel_area"),
        F.sum(F.when(F.col("capakey") == FL.PLACEHOLDER_CAPAKEY, a).otherwise(0.0))
         .alias("street_area"))
    return out.withColumn("share", F.when(F.col("parcel_area") != 0,
                                          F.col("street_area") / F.col("parcel_area")))


def approx_distinct_parcels_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parcel keys per zone: a HyperLogLog estimate, exact where it is small.

    Zones whose estimate is at most 200 are recounted exactly from their (zone, key) pairs, so
    small zones are exact and large ones cost one sketch each. The parcels are clipped once; the
    counts read the stored pairs.
    """
    clipped, _, _ = staged_clips(spark, data_dir)
    house = Warehouse.fresh(spark, "zone-keys")
    keys = clipped.select("project_id", "capakey")
    house.overwrite("keys", keys)
    parcels = house.read("keys", keys.schema)
    est = parcels.groupBy("project_id").agg(
        F.approx_count_distinct("capakey", 0.01).alias("distinct_parcels"))
    small = est.filter(F.col("distinct_parcels") <= 200).select(F.col("project_id").alias("_p"))
    if fits(small, S.ZONE_BROADCAST_ROWS):
        small = F.broadcast(small)
    exact = (parcels.join(small, parcels["project_id"] == small["_p"], "left_semi")
                    .filter(F.col("capakey").isNotNull())
                    .select("project_id", "capakey").distinct()
                    .groupBy("project_id").agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, "project_id", "left")
               .select("project_id", F.coalesce("_exact", "distinct_parcels").cast("bigint")
                       .alias("distinct_parcels")))


# ---- building grounds reports -------------------------------------------------------------

def _grounds(spark: SparkSession, data_dir: str, per_zone: bool = False, **kw) -> DataFrame:
    return S.potential_building_grounds(*staged_clips(spark, data_dir), per_zone=per_zone, **kw)


def vacant_area_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    grounds = _grounds(spark, data_dir, per_zone=True)
    per_zone = grounds.groupBy("project_id").agg(F.count(F.lit(1)).alias("grounds"),
                                                 F.sum("area").alias("area"))
    names = _read(spark, data_dir, "zones").select(F.col("id").alias("project_id"), "naam")
    if fits(names, S.ZONE_BROADCAST_ROWS):
        names = F.broadcast(names)
    return per_zone.join(names, "project_id", "left").select(
        "project_id", "naam", "grounds", "area")


def top_grounds_per_zone(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    grounds = S.with_area_and_box(_grounds(spark, data_dir, per_zone=True))
    order = Window.partitionBy("project_id").orderBy(
        F.desc("area"), F.asc_nulls_last("capakey"), F.asc("xmin"), F.asc("ymin"))
    ranked = grounds.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select(
        "project_id", F.col("rank").cast("int").alias("rank"), "capakey", "voorschriften", "area")


def grounds_by_regulation(spark: SparkSession, data_dir: str) -> DataFrame:
    grounds = _grounds(spark, data_dir)
    return grounds.groupBy("voorschriften").agg(
        F.count(F.lit(1)).alias("grounds"), F.sum("area").alias("area"),
        F.count_distinct("capakey").alias("parcels"))


def grounds_near_threshold(spark: SparkSession, data_dir: str, low: float = 290.0,
                           high: float = 310.0, min_area: float = 300.0) -> DataFrame:
    near = _grounds(spark, data_dir, min_area=None,
                    area_filter=F.col("area").between(low, high))
    return near.select("capakey", "voorschriften", "area",
                       (F.col("area") > min_area).alias("kept"))


def approx_ground_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    grounds = _grounds(spark, data_dir)
    approx = grounds.agg(F.percentile_approx("area", qs, 10000).alias("_v"))
    return approx.select(F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                   F.col("_v").alias("area")))).select(
        F.col("col.q").alias("q"), F.col("col.area").alias("area"))


def residential_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, zoning, _ = staged_clips(spark, data_dir)
    res = S.residential_zones(zoning, _read(spark, data_dir, "zones"))
    keyed = (res.filter(F.col("naam").isNotNull() & F.col("hoofdcode").isNotNull())
                .withColumn("_k", G.canonical("geometry")))
    variant = F.coalesce(F.col("voorschriften"), F.lit("\u0000null"))
    return (keyed.groupBy("naam", "hoofdcode", "_k").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(F.col("voorschriften").isNull(), variant))
                 .alias("variants"),
                F.min("voorschriften").alias("kept"))
            .filter((F.col("rows") >= 2) & (F.col("variants") >= 2))
            .select("naam", "hoofdcode", "rows", "variants", "kept"))


# ---- union areas -----------------------------------------------------------------------------

def zone_union_area(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = _read(spark, data_dir, "zones").withColumn("_one", F.lit(1))
    totals = zones.groupBy("_one").agg(F.count(F.lit(1)).alias("zones"),
                                       F.sum(G.area("geometry")).alias("area_sum"))
    union = union_area(zones.select("_one", "geometry"), "geometry", ["_one"], 500.0)
    a = zones.select(F.col("id").alias("id_a"), F.col("geometry").alias("_ga"))
    b = zones.select(F.col("id").alias("id_b"), F.col("geometry").alias("_gb"))
    shared = (box_pairs(a, b, "_ga", "_gb", 1000.0).filter(F.col("id_a") < F.col("id_b"))
              .select(F.lit(1).alias("_one"), G.intersection("_ga", "_gb").alias("geometry")))
    twice = union_area(shared, "geometry", ["_one"], 500.0, "multi_covered")
    return (totals.join(union, "_one", "left").join(twice, "_one", "left")
                  .select("zones", "area_sum",
                          F.coalesce("union_area", F.lit(0.0)).alias("union_area"),
                          F.coalesce("multi_covered", F.lit(0.0)).alias("multi_covered")))


def dissolve_residential_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    zoning = (FL.filter_residential(_read(spark, data_dir, "zoning"))
              .filter(FL.usable("geometry")).select("hoofdcode", "geometry"))
    per_code = zoning.groupBy("hoofdcode").agg(F.count(F.lit(1)).alias("rows"),
                                               F.sum(G.area("geometry")).alias("area_sum"))
    unions = union_area(zoning, "geometry", ["hoofdcode"])
    codes = per_code.join(unions, "hoofdcode")
    every = zoning.select(F.lit("all").alias("hoofdcode"), "geometry")
    total = every.groupBy("hoofdcode").agg(F.count(F.lit(1)).alias("rows"),
                                           F.sum(G.area("geometry")).alias("area_sum"))
    overall = total.join(union_area(every, "geometry", ["hoofdcode"]), "hoofdcode")
    return (codes.select("hoofdcode", "rows", "area_sum", "union_area")
                 .unionByName(overall.select("hoofdcode", "rows", "area_sum", "union_area")))


def residential_area_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = _read(spark, data_dir, "zones")
    zoning = (FL.filter_residential(_read(spark, data_dir, "zoning"))
              .filter(FL.usable("geometry")).select("geometry"))
    pieces = S.clip_to_zones(zoning, zones, "geometry", [])
    res = union_area(pieces, "geometry", ["project_id"], out="residential_area")
    out = zones.select(F.col("id").alias("project_id"), G.area("geometry").alias("zone_area"))
    out = out.join(res, "project_id", "left").fillna(0.0, ["residential_area"])
    return out.withColumn("share", F.when(F.col("zone_area") != 0,
                                          F.col("residential_area") / F.col("zone_area")))


def built_coverage_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = (_read(spark, data_dir, "parcels")
               .filter(F.col("capakey").isNotNull()
                       & (F.col("capakey") != FL.PLACEHOLDER_CAPAKEY))
               .filter(FL.usable("geometry")).select("capakey", "geometry"))
    buildings = (_read(spark, data_dir, "buildings").filter(FL.usable("shape"))
                 .select("shape"))
    parcel_area = union_area(parcels, "geometry", ["capakey"], S.FINE_CELL, "parcel_area")
    pairs = spatial_join(parcels, buildings, "geometry", "shape", S.FINE_CELL)
    pieces = pairs.select("capakey", G.intersection("geometry", "shape").alias("geometry"))
    built = union_area(pieces, "geometry", ["capakey"], S.FINE_CELL, "built_area")
    out = parcel_area.join(built, "capakey", "left").fillna(0.0, ["built_area"])
    return out.withColumn("share", F.when(F.col("parcel_area") != 0,
                                          F.col("built_area") / F.col("parcel_area")))


def unscreened_parcel_area(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = (_read(spark, data_dir, "parcels").filter(F.col("capakey").isNotNull())
               .filter(FL.usable("geometry"))
               .select(_division().alias("division"), "geometry"))
    zoning = (FL.filter_residential(_read(spark, data_dir, "zoning"))
              .filter(FL.usable("geometry")).select(F.col("geometry").alias("_z")))
    zones = _read(spark, data_dir, "zones").filter(FL.usable("geometry")).select("geometry")
    pairs = spatial_join(parcels, zoning, "geometry", "_z", S.OVERLAY_CELL)
    pieces = pairs.select("division", G.intersection("geometry", "_z").alias("geometry"))
    cell = S.OVERLAY_CELL
    res_cells = cell_unions(pieces, "geometry", ["division"], cell)
    zone_cells = cell_unions(zones, "geometry", [], cell).select(
        F.col("_ucx").alias("_zcx"), F.col("_ucy").alias("_zcy"), F.col("_union").alias("_zu"))
    joined = res_cells.join(zone_cells, (F.col("_ucx") == F.col("_zcx"))
                            & (F.col("_ucy") == F.col("_zcy")), "left")
    areas = joined.groupBy(F.col("division").alias("_div")).agg(
        F.sum(G.area("_union")).alias("_area"),
        F.sum(G.difference_area("_union", "_zu")).alias("_outside"))
    # Divisions without residential land have a row as well.
    divisions = (_read(spark, data_dir, "parcels").filter(F.col("capakey").isNotNull())
                 .select(_division().alias("division")).distinct())
    return divisions.join(areas, F.col("division").eqNullSafe(F.col("_div")), "left").select(
        "division", F.coalesce("_area", F.lit(0.0)).alias("residential_area"),
        F.coalesce("_outside", F.lit(0.0)).alias("outside_zones"))


# ---- clusters of touching features -----------------------------------------------------------

def _touching(features: DataFrame, key: str) -> DataFrame:
    """Links (src, dst) between features that share a point, from the smaller ``key`` to the larger.

    The keys are compared before the shapes, so each pair is tested once and no feature against itself.
    """
    left = features.select(F.col(key).alias("src"), "geometry")
    right = features.select(F.col(key).alias("dst"), F.col("geometry").alias("_other"))
    meet = (F.col("src") < F.col("dst")) & G.intersects("geometry", "_other")
    return box_pairs(left, right, "geometry", "_other", S.FINE_CELL, exact=meet).select("src", "dst")


def parcel_adjacency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = (_read(spark, data_dir, "parcels")
               .filter(F.col("capakey").isNotNull()
                       & (F.col("capakey") != FL.PLACEHOLDER_CAPAKEY))
               .filter(FL.usable("geometry")).select("capakey", "geometry"))
    nodes = parcels.select(F.col("capakey").alias("node")).distinct()
    comp = connected_components(_touching(parcels, "capakey"), nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("capakey"), "component",
                                                "size")


def assemble_vacant_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    grounds = (_grounds(spark, data_dir).withColumn("gid", F.monotonically_increasing_id())
               .checkpoint())
    comp = connected_components(_touching(grounds, "gid"), grounds.select(F.col("gid").alias("node")))
    sites = grounds.join(comp, grounds["gid"] == comp["node"])
    b = G.bounds("geometry")
    summary = sites.groupBy("component").agg(
        F.count(F.lit(1)).alias("grounds"), F.count_distinct("capakey").alias("parcels"),
        F.min("capakey").alias("first_key"), F.sum("area").alias("area_sum"),
        F.min(b[0]).alias("xmin"), F.min(b[1]).alias("ymin"),
        F.max(b[2]).alias("xmax"), F.max(b[3]).alias("ymax"))
    unions = union_area(sites.select("component", "geometry"), "geometry", ["component"],
                        S.FINE_CELL)
    return summary.join(unions, "component").select(
        "grounds", "parcels", "first_key", "area_sum", "union_area",
        "xmin", "ymin", "xmax", "ymax")
