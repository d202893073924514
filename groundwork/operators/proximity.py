"""The nearest feature of another layer, at any distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators.spatial import box_pairs, with_box

# First search radius in metres; most features have a neighbour this near.
FIRST_REACH = 50.0


def nearest_features(left: DataFrame, right: DataFrame, left_id: str, right_id: str, left_geom: str,
                     right_geom: str, reach: float = FIRST_REACH, tolerance: float = 1e-6
                     ) -> DataFrame:
    """For every left row the distance to the nearest right row and the smallest ``right_id`` among
    those at most ``tolerance`` farther away.

    Searches in growing rings: left rows are joined with all right rows within ``reach``. A row whose
    nearest one is no farther than that is done, as nothing outside can be nearer; the others go on
    with twice the reach, and only they are joined again. ``left_id`` must be unique. Returns left_id,
    distance and right_id; left rows are missing only if the right side has no geometry at all.
    """
    todo = left.select(left_id, left_geom)
    corners = [f"{f}(_b{c})" for f, c in (("min", "x0"), ("min", "y0"), ("max", "x1"), ("max", "y1"))]
    extent = (with_box(todo.select(F.col(left_geom).alias("_any")).unionByName(
        right.select(F.col(right_geom).alias("_any"))), "_any", "_b").selectExpr(*corners).first())
    farthest = 0.0 if extent[0] is None else (extent[2] - extent[0]) + (extent[3] - extent[1])
    same = Window.partitionBy(left_id)
    found = None
    while True:
        near = (box_pairs(todo, right.select(right_id, right_geom), left_geom, right_geom, 2 * reach,
                          any_size=True, reach=reach + 2 * tolerance)
                .select(left_id, right_id, G.distance(left_geom, right_geom).alias("distance")))
        done = (near.withColumn("_least", F.min("distance").over(same))
                .filter((F.col("_least") <= reach) & (F.col("distance") <= F.col("_least") + tolerance))
                .groupBy(left_id).agg(F.min("_least").alias("distance"),
                                      F.min(right_id).alias(right_id)).checkpoint())
        found = done if found is None else found.unionByName(done)
        todo = todo.join(done, left_id, "left_anti").checkpoint()
        if reach > farthest or todo.isEmpty():
            return found
        reach *= 2
