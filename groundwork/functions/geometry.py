"""Geometry functions as Spark SQL column expressions.

Geometry travels through plans as 2D WKB in a ``BINARY`` column. The exact work (predicates,
overlay, validity, repair, area, canonical form) is done by a small Java adapter over the JTS
library that ships with Spark (``groundwork/jvm/GeometryFunctions.java``). It is registered as
Java UDFs, so it runs in the executor JVM inside the query plan; no row goes through Python.

The adapter is compiled on first use into ``groundwork/jvm/build`` (or ``~/.cache/groundwork``
when the package folder is read-only). On a cluster, build it once and point the session setting
``spark.groundwork.geometryJar`` at the jar on shared storage.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import subprocess
import zipfile
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JAR_SETTING = "spark.groundwork.geometryJar"
_SOURCE = Path(__file__).resolve().parent.parent / "jvm" / "GeometryFunctions.java"
_CLASS = "groundwork.jvm.GeometryFunctions"

# SQL name -> (nested Java class, return type)
_FUNCTIONS: dict[str, tuple[str, T.DataType]] = {
    "gw_bounds": ("Bounds", T.ArrayType(T.DoubleType())),
    "gw_is_valid": ("IsValid", T.BooleanType()),
    "gw_is_empty": ("IsEmpty", T.BooleanType()),
    "gw_area": ("Area", T.DoubleType()),
    "gw_dimension": ("Dimension", T.IntegerType()),
    "gw_has_lower_dimension": ("HasLowerDimension", T.BooleanType()),
    "gw_type_name": ("TypeName", T.StringType()),
    "gw_num_parts": ("NumParts", T.IntegerType()),
    "gw_num_polygons": ("NumPolygons", T.IntegerType()),
    "gw_num_vertices": ("NumVertices", T.IntegerType()),
    "gw_intersects": ("Intersects", T.BooleanType()),
    "gw_relate": ("Relate", T.StringType()),
    "gw_covers": ("Covers", T.BooleanType()),
    "gw_intersection": ("Intersection", T.BinaryType()),
    "gw_intersection_area": ("IntersectionArea", T.DoubleType()),
    "gw_clip": ("Clip", T.BinaryType()),
    "gw_clip_to_box": ("ClipToBox", T.BinaryType()),
    "gw_make_valid": ("MakeValid", T.BinaryType()),
    "gw_multi": ("Multi", T.BinaryType()),
    "gw_canonical": ("Canonical", T.BinaryType()),
    "gw_union_all": ("UnionAll", T.BinaryType()),
    "gw_union_area": ("UnionArea", T.DoubleType()),
    "gw_difference": ("Difference", T.BinaryType()),
    "gw_covered_twice": ("CoveredTwice", T.BinaryType()),
    "gw_polygons": ("Polygons", T.ArrayType(T.BinaryType())),
    "gw_side_spans": ("SideSpans", T.ArrayType(T.ArrayType(T.DoubleType()))),
    "gw_difference_area": ("DifferenceArea", T.DoubleType()),
    "gw_centroid": ("Centroid", T.ArrayType(T.DoubleType())),
    "gw_widen": ("Widen", T.BinaryType()),
    "gw_boundary_within": ("BoundaryWithin", T.DoubleType()),
    "gw_distance": ("Distance", T.DoubleType()),
    "gw_hilbert_place": ("HilbertPlace", T.LongType()),
    "gw_length": ("Length", T.DoubleType()),
    "gw_from_text": ("FromText", T.BinaryType()),
    "gw_as_text": ("AsText", T.StringType()),
}


def _class_path(spark: SparkSession | None) -> str:
    """Where the compiler finds Spark and JTS: the class path of the running JVM, else
    ``SPARK_HOME/jars``, else the jars beside an installed PySpark."""
    if spark is not None:
        entries = spark.sparkContext._jvm.System.getProperty("java.class.path").split(os.pathsep)
        if any("jts-core" in e for e in entries) or any(
                Path(e.rstrip("*")).is_dir() and any(Path(e.rstrip("*")).glob("jts-core*.jar"))
                for e in entries if e):
            return os.pathsep.join(e for e in entries if e)
    if os.environ.get("SPARK_HOME"):
        return str(Path(os.environ["SPARK_HOME"]) / "jars" / "*")
    import pyspark

    return str(Path(pyspark.__file__).resolve().parent / "jars" / "*")


def _build_dir() -> Path:
    local = _SOURCE.parent / "build"
    try:
        local.mkdir(parents=True, exist_ok=True)
        if os.access(local, os.W_OK):
            return local
    except OSError:
        pass
    cache = Path.home() / ".cache" / "groundwork"
    cache.mkdir(parents=True, exist_ok=True)
    return cache


def build_jar(spark: SparkSession | None = None, folder: Path | None = None) -> Path:
    """Compile the Java adapter against Spark's own jars; reuse the jar while the source is unchanged."""
    digest = hashlib.sha256(_SOURCE.read_bytes()).hexdigest()[:16]
    out = folder or _build_dir()
    jar = out / f"groundwork-geometry-{digest}.jar"
    if jar.exists():
        return jar
    javac = shutil.which("javac")
    if javac is None:
        raise RuntimeError(
            f"javac not found; build the geometry jar elsewhere and set {JAR_SETTING}"
        )
    classes = out / f"classes-{digest}-{os.getpid()}"
    classes.mkdir(parents=True, exist_ok=True)
    ran = subprocess.run(
        [javac, "-nowarn", "-encoding", "UTF-8", "--release", "17",
         "-cp", _class_path(spark), "-d", str(classes), str(_SOURCE)],
        capture_output=True, text=True, check=False,
    )
    if ran.returncode:
        raise RuntimeError(f"javac could not compile {_SOURCE.name}:\n{ran.stderr[-2000:]}")
    partial = out / f".{jar.name}.{os.getpid()}"
    with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(classes.rglob("*.class")):
            zf.write(path, path.relative_to(classes).as_posix())
    os.replace(partial, jar)
    shutil.rmtree(classes, ignore_errors=True)
    return jar


def ensure_geometry_functions(spark: SparkSession) -> None:
    """Register the geometry SQL functions in this session (idempotent)."""
    if spark.catalog.functionExists(list(_FUNCTIONS)[-1]) and spark.catalog.functionExists(
            list(_FUNCTIONS)[0]):
        return
    jar = spark.conf.get(JAR_SETTING, None) or str(build_jar(spark))
    spark.sql(f"ADD JAR '{jar}'")
    for name, (cls, rtype) in _FUNCTIONS.items():
        spark.udf.registerJavaFunction(name, f"{_CLASS}${cls}", rtype)


def _call(name: str, *cols: Column | str) -> Column:
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


# ---- column helpers -----------------------------------------------------------------

def bounds(g: Column | str) -> Column:
    """Array [xmin, ymin, xmax, ymax]; null for null or empty geometry."""
    return _call("gw_bounds", g)


def is_valid(g: Column | str) -> Column:
    return _call("gw_is_valid", g)


def is_empty(g: Column | str) -> Column:
    return _call("gw_is_empty", g)


def area(g: Column | str) -> Column:
    return _call("gw_area", g)


def dimension(g: Column | str) -> Column:
    return _call("gw_dimension", g)


def has_lower_dimension(g: Column | str) -> Column:
    return _call("gw_has_lower_dimension", g)


def type_name(g: Column | str) -> Column:
    return _call("gw_type_name", g)


def num_parts(g: Column | str) -> Column:
    return _call("gw_num_parts", g)


def num_polygons(g: Column | str) -> Column:
    return _call("gw_num_polygons", g)


def num_vertices(g: Column | str) -> Column:
    return _call("gw_num_vertices", g)


def intersects(a: Column | str, b: Column | str) -> Column:
    return _call("gw_intersects", a, b)


def relate(a: Column | str, b: Column | str) -> Column:
    return _call("gw_relate", a, b)


def covers(a: Column | str, b: Column | str) -> Column:
    return _call("gw_covers", a, b)


def intersection(a: Column | str, b: Column | str) -> Column:
    return _call("gw_intersection", a, b)


def intersection_area(a: Column | str, b: Column | str) -> Column:
    return _call("gw_intersection_area", a, b)


def clip(a: Column | str, b: Column | str) -> Column:
    """Intersection when a and b meet and the result is valid, else null."""
    return _call("gw_clip", a, b)


def clip_to_box(g, xmin, ymin, xmax, ymax) -> Column:
    return _call("gw_clip_to_box", g, xmin, ymin, xmax, ymax)


def make_valid(g: Column | str) -> Column:
    return _call("gw_make_valid", g)


def multi(g: Column | str) -> Column:
    return _call("gw_multi", g)


def canonical(g: Column | str) -> Column:
    return _call("gw_canonical", g)


def union_all(gs: Column | str) -> Column:
    return _call("gw_union_all", gs)


def union_area(gs: Column | str) -> Column:
    return _call("gw_union_area", gs)


def difference(a: Column | str, b: Column | str) -> Column:
    """Land of a outside b, as a multipolygon."""
    return _call("gw_difference", a, b)


def covered_twice(gs: Column | str) -> Column:
    """Land that two or more of an array of geometries cover, as a multipolygon."""
    return _call("gw_covered_twice", gs)


def polygons(g: Column | str) -> Column:
    return _call("gw_polygons", g)


def side_spans(g, xmin, ymin, xmax, ymax) -> Column:
    """Array of [side, from, to] where g runs along the west, south, east or north side of a box."""
    return _call("gw_side_spans", g, xmin, ymin, xmax, ymax)


def difference_area(a: Column | str, b: Column | str) -> Column:
    return _call("gw_difference_area", a, b)


def centroid(g: Column | str) -> Column:
    """Array [x, y] of the centroid; null for null or empty geometry."""
    return _call("gw_centroid", g)


def widen(g: Column | str, distance: float) -> Column:
    return _call("gw_widen", g, F.lit(float(distance)))


def boundary_within(a: Column | str, b: Column | str) -> Column:
    """Length of the boundary of a that lies in b."""
    return _call("gw_boundary_within", a, b)


def distance(a: Column | str, b: Column | str) -> Column:
    return _call("gw_distance", a, b)


def hilbert_place(x: Column, y: Column, bits: int) -> Column:
    """Place along the Hilbert curve of whole coordinates from 0 to 2^bits - 1."""
    return _call("gw_hilbert_place", x.cast("long"), y.cast("long"), F.lit(bits))


def length(g: Column | str) -> Column:
    return _call("gw_length", g)


def from_text(wkt: Column | str) -> Column:
    return _call("gw_from_text", wkt)


def as_text(g: Column | str) -> Column:
    return _call("gw_as_text", g)
