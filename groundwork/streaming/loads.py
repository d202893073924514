"""Streaming jobs over deliveries that arrive as Parquet files in a folder.

Every job reads its folder with Structured Streaming (all files waiting make one micro-batch, so that a
load of many files is handled at once and by all cores), handles each micro-batch with ``foreachBatch`` and keeps its progress in a checkpoint location, so a job
stopped at any point continues where it left off when started again with the same locations.

Exactly once: each micro-batch writes its rows as partition ``batch=<epoch>`` with dynamic
partition overwrite, and state is always read without the current epoch's partition. A
micro-batch that is replayed after a failure therefore rewrites the same partition with the
same rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundwork.functions import geometry as G
from groundwork.operators import filters as FL
from groundwork.operators import lookups as LK
from groundwork.operators.spatial import group_unmatched
from groundwork.plans import screening as S
from groundwork.sources.layers import SCHEMAS, spread
from groundwork.sources.warehouse import Warehouse

# Number of hash buckets of the current footprint table; a load rewrites only its buckets.
CURRENT_BUCKETS = 64

# A footprint surveyed this many days before the latest survey date already seen is late.
LATE_DAYS = 30


def read_loads(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
               ) -> DataFrame:
    """A stream over the delivery files of one input table, with its declared schema.

    A micro-batch takes all files waiting, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def drain(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every delivery available now, then stop; resumable from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handle)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def write_epoch(wh: Warehouse, table: str, rows: DataFrame, epoch: int) -> None:
    """Write a micro-batch's rows as partition batch=<epoch>, replacing only that partition."""
    (rows.withColumn("batch", F.lit(int(epoch))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(wh.path(table)))


def read_state(wh: Warehouse, table: str, schema: T.StructType, before: int | None = None
               ) -> DataFrame:
    """Rows of a per-epoch table, optionally only those of earlier epochs."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    wh.create_if_absent(table, full, ["batch"])
    df = wh.read(table, full)
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df.select(*schema.names)


# ---- staging as loads arrive ----------------------------------------------------------------

PIECE_SCHEMA = T.StructType([T.StructField("oidn", T.LongType()),
                             T.StructField("loaded_at", T.TimestampType()),
                             T.StructField("project_id", T.LongType()),
                             T.StructField("geometry", T.BinaryType())])


def stage_buildings(spark: SparkSession, folder: str, zones: DataFrame, wh: Warehouse,
                    checkpoint: str) -> DataFrame:
    """Clip each arriving footprint to the zones and append its pieces to staged buildings."""
    G.ensure_geometry_functions(spark)
    zones = zones.cache()

    def handle(batch: DataFrame, epoch: int) -> None:
        pieces = S.clip_to_zones(spread(batch), zones, "shape", ["oidn", "loaded_at"])
        write_epoch(wh, "staged_buildings_stream", pieces.select(*PIECE_SCHEMA.names), epoch)

    drain(read_loads(spark, folder, "buildings"), handle, checkpoint)
    return read_state(wh, "staged_buildings_stream", PIECE_SCHEMA)


PARCEL_PIECE_SCHEMA = T.StructType([T.StructField("capakey", T.StringType()),
                                    T.StructField("project_id", T.LongType()),
                                    T.StructField("geometry", T.BinaryType())])


def stage_parcels(spark: SparkSession, folder: str, zones: DataFrame, wh: Warehouse,
                  checkpoint: str) -> DataFrame:
    """Clip each arriving parcel row to the zones and append its pieces to staged parcels."""
    G.ensure_geometry_functions(spark)
    zones = zones.cache()

    def handle(batch: DataFrame, epoch: int) -> None:
        pieces = S.clip_to_zones(spread(batch), zones, "geometry", ["capakey"])
        write_epoch(wh, "staged_parcels_stream", pieces.select(*PARCEL_PIECE_SCHEMA.names),
                    epoch)

    drain(read_loads(spark, folder, "parcels"), handle, checkpoint)
    return read_state(wh, "staged_parcels_stream", PARCEL_PIECE_SCHEMA)


# ---- current footprints ------------------------------------------------------------------

CURRENT_SCHEMA = T.StructType([*SCHEMAS["buildings"].fields,
                               T.StructField("bucket", T.IntegerType())])


def latest_buildings_upsert(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str,
                            buckets: int = CURRENT_BUCKETS) -> DataFrame:
    """Merge each load into the current footprint table on oidn; the later loaded_at wins.

    The table is split into hash buckets of oidn, and a load rewrites only the buckets it
    touches. Keeping the greatest loaded_at is order-free and idempotent, so a replayed load
    changes nothing.
    """
    table = "current_buildings"
    wh.create_if_absent(table, CURRENT_SCHEMA, ["bucket"])
    cols = SCHEMAS["buildings"].names

    def handle(batch: DataFrame, epoch: int) -> None:
        arrived = batch.withColumn("bucket", F.pmod(F.xxhash64("oidn"), F.lit(buckets))
                                   .cast("int"))
        touched = arrived.select("bucket").distinct()
        current = wh.read(table, CURRENT_SCHEMA).join(touched, "bucket", "left_semi")
        merged = current.unionByName(arrived.select(*CURRENT_SCHEMA.names))
        latest = (merged.groupBy("bucket", "oidn")
                        .agg(F.max_by(F.struct(*[c for c in cols if c != "oidn"]), "loaded_at")
                             .alias("_r"))
                        .select("oidn", "_r.*", "bucket")
                        .select(*CURRENT_SCHEMA.names)).checkpoint()
        (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("bucket").parquet(wh.path(table)))

    drain(read_loads(spark, folder, "buildings"), handle, checkpoint)
    return wh.read(table, CURRENT_SCHEMA).drop("bucket")


# ---- building grounds kept current -------------------------------------------------------

GROUND_SCHEMA = T.StructType([T.StructField("capakey", T.StringType()),
                              T.StructField("voorschriften", T.StringType()),
                              T.StructField("geometry", T.BinaryType()),
                              T.StructField("area", T.DoubleType())])

VERSION_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def rescreen_on_building_loads(spark: SparkSession, folder: str, zones: DataFrame,
                               zoning: DataFrame, parcels: DataFrame, wh: Warehouse,
                               checkpoint: str) -> DataFrame:
    """Keep the building grounds current while footprints arrive.

    The result starts as the grounds with no footprint at all; each load clips its footprints
    to the zones and withdraws every ground one of them meets. Withdrawing is idempotent, so a
    replayed load changes nothing.
    """
    G.ensure_geometry_functions(spark)

    def version(epoch: int) -> DataFrame:
        """Names the current version apart from its rows, as it may have none."""
        return spark.createDataFrame([(epoch,)], VERSION_SCHEMA)

    staged = S.stage_layers(spark.createDataFrame([], SCHEMAS["buildings"]), zoning, parcels,
                            zones)
    versions = "grounds_versions"
    full = T.StructType([*GROUND_SCHEMA.fields, T.StructField("batch", T.LongType())])
    wh.create_if_absent(versions, full, ["batch"])
    if read_state(wh, "grounds_current", VERSION_SCHEMA).isEmpty():
        start = S.potential_building_grounds(staged["parcels"], staged["zoning"],
                                             staged["buildings"])
        write_epoch(wh, versions, start.select(*GROUND_SCHEMA.names), -1)
        write_epoch(wh, "grounds_current", version(-1), -1)
    zones = zones.cache()

    def handle(batch: DataFrame, epoch: int) -> None:
        prior = wh.read(versions, full).filter(F.col("batch") < epoch)
        last = read_state(wh, "grounds_current", VERSION_SCHEMA, before=epoch).agg(
            F.max("version")).first()[0]
        current = prior.filter(F.col("batch") == last).select(*GROUND_SCHEMA.names)
        pieces = S.clip_to_zones(spread(batch), zones, "shape", []).select(
            F.col("geometry").alias("_bgeom"))
        kept = group_unmatched(current, pieces, ["capakey", "voorschriften", "geometry"],
                               "geometry", "_bgeom", S.FINE_CELL, [F.first("area").alias("area")])
        write_epoch(wh, versions, kept.select(*GROUND_SCHEMA.names).checkpoint(), epoch)
        write_epoch(wh, "grounds_current", version(epoch), epoch)

    drain(read_loads(spark, folder, "buildings"), handle, checkpoint)
    done = wh.read(versions, full)
    last = read_state(wh, "grounds_current", VERSION_SCHEMA).agg(F.max("version")).first()[0]
    return done.filter(F.col("batch") == last).select(*GROUND_SCHEMA.names)


# ---- counts of arriving footprints -------------------------------------------------------

DAY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("rows", T.LongType())])
LATE_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                            T.StructField("rows", T.LongType()),
                            T.StructField("max_measured", T.DateType())])


def late_footprint_counts(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str,
                          late_days: int = LATE_DAYS) -> DataFrame:
    """Rows per survey day, leaving out rows surveyed more than ``late_days`` before the latest
    survey date of the rows loaded before them; late rows are counted on a null day.

    Once a survey date is more than ``late_days`` past a day, every further row of that day would be late,
    so its count is final: it is written to the table ``day_counts`` with the load that closed the day,
    once, also when that load is replayed after a stop. Returns all days so far, closed or still open;
    the null day has a row even when nothing was late.

    The latest survey date seen so far is the only state carried between loads. Within a load
    the running maximum over earlier loaded_at values comes from the maxima of earlier days (one
    row a day) and a window within each day over one row per load time.
    """
    table = "late_counts"

    def handle(batch: DataFrame, epoch: int) -> None:
        seen = read_state(wh, table, LATE_SCHEMA, before=epoch).agg(
            F.max("max_measured")).first()[0]
        sizes = batch.groupBy("loaded_at", "measured_on").agg(F.count(F.lit(1)).alias("_n"))
        times = (sizes.groupBy("loaded_at").agg(F.max("measured_on").alias("_top"))
                 .withColumn("_day", utc_date("loaded_at")))
        days = times.groupBy(F.col("_day").alias("_load_day")).agg(F.max("_top").alias("_top"))
        before = Window.orderBy("_load_day").rowsBetween(Window.unboundedPreceding, -1)
        days = days.select("_load_day", F.max("_top").over(before).alias("_before"))
        same_day = (Window.partitionBy("_day").orderBy("loaded_at")
                    .rowsBetween(Window.unboundedPreceding, -1))
        times = (times.join(F.broadcast(days), F.col("_day") == F.col("_load_day"))
                 .select("loaded_at", F.greatest("_before", F.max("_top").over(same_day),
                                                 F.lit(seen).cast("date")).alias("_prev")))
        late = F.col("_prev").isNotNull() & (
            F.col("measured_on") < F.date_sub(F.col("_prev"), late_days))
        counts = (sizes.join(times, "loaded_at")
                  .select(F.when(late, F.lit(None)).otherwise(F.col("measured_on")).alias("day"), "_n")
                  .groupBy("day").agg(F.sum("_n").alias("rows")))
        top = batch.agg(F.max("measured_on").alias("m")).first()["m"]
        if seen is not None and (top is None or seen > top):
            top = seen
        write_epoch(wh, table, counts.withColumn("max_measured", F.lit(top).cast("date")), epoch)
        # Days before the first limit were closed by earlier loads.
        closing = F.col("day") < F.date_sub(F.lit(top).cast("date"), late_days)
        if seen is not None:
            closing = closing & (F.col("day") >= F.date_sub(F.lit(seen).cast("date"), late_days))
        write_epoch(wh, "day_counts", _day_totals(
            read_state(wh, table, LATE_SCHEMA, before=epoch + 1).filter(closing)), epoch)

    drain(read_loads(spark, folder, "buildings"), handle, checkpoint)
    none_late = spark.createDataFrame([(None, 0)], "day date, rows long")
    counted = read_state(wh, table, LATE_SCHEMA)
    closed = closed_day_counts(wh)
    still_open = counted.join(closed.select("day"), "day", "left_anti").select("day", "rows")
    return closed.unionByName(_day_totals(still_open.unionByName(none_late)))


def _day_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day").agg(F.sum("rows").alias("rows"))


def closed_day_counts(wh: Warehouse) -> DataFrame:
    """Days whose count can't change any more, each once."""
    return read_state(wh, "day_counts", DAY_SCHEMA)


KIND_SCHEMA = T.StructType([T.StructField("load_date", T.DateType()),
                            T.StructField("kind", T.StringType()),
                            T.StructField("rows", T.LongType())])
SEEN_SCHEMA = T.StructType([T.StructField("oidn", T.LongType()),
                            T.StructField("fingerprint", T.StringType())])


def utc_date(ts: str):
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def _fingerprint(cols: list[str]):
    """A hash of every column; timestamps count to the microsecond."""
    exact = [F.unix_micros(c).alias(c) if c == "loaded_at" else F.col(c) for c in cols]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def building_load_summary(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str
                          ) -> DataFrame:
    """Per UTC load date: rows that are new objects, changed versions or repeated deliveries.

    Seen object ids and row fingerprints (a hash of every column) are the state carried between
    loads; within a load, rows are compared with the earlier rows of the same object.
    """
    cols = SCHEMAS["buildings"].names

    def handle(batch: DataFrame, epoch: int) -> None:
        seen = read_state(wh, "seen_buildings", SEEN_SCHEMA, before=epoch)
        rows = batch.withColumn("fingerprint", _fingerprint(cols))
        by_object = Window.partitionBy("oidn").orderBy("loaded_at", "fingerprint")
        by_row = Window.partitionBy("fingerprint").orderBy("loaded_at")
        rows = (rows.withColumn("_obj_rank", F.row_number().over(by_object))
                    .withColumn("_row_rank", F.row_number().over(by_row)))
        seen_rows = seen.select(F.col("fingerprint").alias("_sf")).distinct()
        seen_ids = seen.select(F.col("oidn").alias("_so")).distinct()
        rows = (rows.join(seen_rows, rows["fingerprint"] == seen_rows["_sf"], "left")
                    .join(seen_ids, rows["oidn"] == seen_ids["_so"], "left"))
        kind = (F.when(F.col("_sf").isNotNull() | (F.col("_row_rank") > 1), "repeat")
                 .when(F.col("_so").isNull() & (F.col("_obj_rank") == 1), "new")
                 .otherwise("update"))
        out = (rows.select(utc_date("loaded_at").alias("load_date"), kind.alias("kind"))
                   .groupBy("load_date", "kind").agg(F.count(F.lit(1)).alias("rows")))
        write_epoch(wh, "load_kinds", out, epoch)
        write_epoch(wh, "seen_buildings", batch.select("oidn", _fingerprint(cols)
                                                       .alias("fingerprint")).distinct(), epoch)

    drain(read_loads(spark, folder, "buildings"), handle, checkpoint)
    return (read_state(wh, "load_kinds", KIND_SCHEMA).groupBy("load_date", "kind")
              .agg(F.sum("rows").alias("rows")))


# ---- the request log ---------------------------------------------------------------------

LOG_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()),
                           T.StructField("mode_norm", T.StringType()),
                           T.StructField("project_id", T.LongType()),
                           T.StructField("user_id", T.StringType())])


def process_requests(spark: SparkSession, folder: str, zones: DataFrame, users: DataFrame,
                     wh: Warehouse, checkpoint: str) -> DataFrame:
    """Resolve each arriving request's zone and account and log it exactly once."""
    zones, users = zones.cache(), users.cache()

    def handle(batch: DataFrame, epoch: int) -> None:
        resolved = LK.resolve_requests(batch, zones, users).select(*LOG_SCHEMA.names)
        write_epoch(wh, "request_log", resolved, epoch)

    drain(read_loads(spark, folder, "project_requests"), handle, checkpoint)
    return read_state(wh, "request_log", LOG_SCHEMA)


def staged_area(pieces: DataFrame) -> DataFrame:
    """Pieces and summed planar area per zone."""
    return pieces.groupBy("project_id").agg(F.count(F.lit(1)).alias("pieces"),
                                            F.sum(G.area("geometry")).alias("area"))


def footprint_area(current: DataFrame) -> DataFrame:
    return current.withColumn("area", F.when(FL.usable("shape"), G.area("shape")))
