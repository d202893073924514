"""Reading the input tables with declared schemas.

Every table is read from Parquet and checked against its declared schema before any work is
planned: a missing column or a column of another type fails the job, extra columns are dropped.
Spatial layers gain a bounding box (``xmin``, ``ymin``, ``xmax``, ``ymax``) and an ``srid`` label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundwork.functions import geometry as G

# Belgian Lambert 72, the planar metre grid all layers are drawn in.
LAMBERT72 = 31370

SCHEMAS: dict[str, T.StructType] = {
    "zones": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("naam", T.StringType()),
        T.StructField("geometry", T.BinaryType()),
    ]),
    "parcels": T.StructType([
        T.StructField("capakey", T.StringType()),
        T.StructField("geometry", T.BinaryType()),
        T.StructField("area_declared", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "parcel_archive": T.StructType([
        T.StructField("version_id", T.LongType()),
        T.StructField("capakey", T.StringType()),
        T.StructField("geometry", T.BinaryType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("replaced_at", T.TimestampType()),
    ]),
    "zoning": T.StructType([
        T.StructField("hoofdcode", T.StringType()),
        T.StructField("voorschriften", T.StringType()),
        T.StructField("geometry", T.BinaryType()),
    ]),
    "buildings": T.StructType([
        T.StructField("oidn", T.LongType()),
        T.StructField("shape", T.BinaryType()),
        T.StructField("building_type", T.StringType()),
        T.StructField("measured_on", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "users": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("normalized_user_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "people": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]),
    "project_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("naam", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "ground_register": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("capakey", T.StringType()),
        T.StructField("voorschriften", T.StringType()),
        T.StructField("geometry", T.BinaryType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
}

# Geometry column of each spatial layer.
GEOMETRY_COLUMN = {"zones": "geometry", "parcels": "geometry", "parcel_archive": "geometry",
                   "zoning": "geometry",
                   "buildings": "shape", "ground_register": "geometry"}

SPATIAL_LAYERS = ("zones", "parcels", "zoning", "buildings")


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail on a missing or mistyped column; keep the declared columns in declared order."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from Parquet and enforce its declared schema."""
    return check_schema(spark.read.parquet(path), SCHEMAS[name], name)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A small table stored as one Parquet row group is read by a single task, which would then do
    all the geometry work of the following narrow stages alone. Large inputs already arrive in
    many splits and are left as they are, so this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(read_table(spark, table_path(data_dir, name), name))


def with_bbox(df: DataFrame, geometry_col: str = "geometry") -> DataFrame:
    """Add the bounding box of every row; null for null or empty geometry."""
    b = G.bounds(geometry_col)
    return (df.withColumn("_bbox", b)
              .withColumns({"xmin": F.col("_bbox")[0], "ymin": F.col("_bbox")[1],
                            "xmax": F.col("_bbox")[2], "ymax": F.col("_bbox")[3]})
              .drop("_bbox"))


def set_srid(df: DataFrame, srid: int) -> DataFrame:
    """Label a layer with a coordinate system id; coordinates are not touched."""
    return df.withColumn("srid", F.lit(srid).cast("int"))


def read_layer(spark: SparkSession, path: str, name: str, srid: int = LAMBERT72) -> DataFrame:
    """Read a spatial layer with its declared schema, bounding box and srid label."""
    G.ensure_geometry_functions(spark)
    df = spread(read_table(spark, path, name))
    return set_srid(with_bbox(df, GEOMETRY_COLUMN[name]), srid)


def layer_profile(layer: DataFrame, name: str) -> DataFrame:
    """Row count, null and empty geometries and the extent of one layer read by read_layer."""
    g = F.col(GEOMETRY_COLUMN[name])
    return layer.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(g.isNull()).alias("null_geometry"),
        F.count_if(g.isNotNull() & G.is_empty(g)).alias("empty_geometry"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    ).select(F.lit(name).alias("layer"), "*")


def read_jdbc_layer(spark: SparkSession, url: str, relation: str, name: str,
                    geometry_expr: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int = 0, upper: int = 0,
                    partitions: int = 1, srid: int = LAMBERT72) -> DataFrame:
    """Read a spatial layer from a PostGIS database over JDBC.

    The database sends geometry as WKB (``geometry_expr`` is e.g. ``ST_AsBinary(shape)``) under
    the layer's geometry column name. With ``partition_column`` the read is split into
    ``partitions`` range queries between ``lower`` and ``upper``, one per task.
    """
    G.ensure_geometry_functions(spark)
    declared = SCHEMAS[name]
    geom = GEOMETRY_COLUMN[name]
    cols = ", ".join(f"{geometry_expr} AS {geom}" if f.name == geom else f.name
                     for f in declared.fields)
    query = f"(SELECT {cols} FROM {relation}) AS layer"
    reader = spark.read
    if partition_column:
        df = reader.jdbc(url, query, column=partition_column, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions, properties=properties)
    else:
        df = reader.jdbc(url, query, properties=properties)
    df = check_schema(df, declared, name)
    return set_srid(with_bbox(df, geom), srid)
