"""Faults of a layer that should cover its land exactly once: overlaps and gaps.

The land is cut into grid cells. Within a cell, what two or more features cover and what none covers are
found exactly; pieces of neighbouring cells that share part of the cell border are then joined to connected
pieces. Uncovered land that connects to the outside of the layer is no gap. No task sees more than one
cell's features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators.components import connected_components
from groundwork.operators.spatial import explode_cells, with_box

CELL = 250.0

# Smaller pieces (m²) and shorter common edges (m) come from rounding.
NOISE = 1e-6


def coverage_faults(layer: DataFrame, key: str, geometry_col: str = "geometry",
                    cell_size: float = CELL) -> DataFrame:
    """Connected pieces of land that two or more features cover, or that none covers but they enclose.

    ``layer`` needs usable geometries, each pair of key and shape once. Pieces that meet at single
    points only are separate. Returns kind (``overlap`` or ``gap``), area, xmin, ymin, xmax, ymax and
    keys: the distinct keys, in order, of the features that cover the overlap or border on the gap.
    """
    s = float(cell_size)
    boxed = with_box(layer.select(F.col(key).alias("_key"), F.col(geometry_col).alias("_geom")), "_geom",
                     "_c")
    # Features that end on a cell's border count for the cells on both sides.
    boxed = boxed.withColumns({f"_c{c}": F.col(f"_c{c}") + (NOISE if c[1] == "1" else -NOISE)
                               for c in ("x0", "y0", "x1", "y1")})
    x, y = F.col("_ccx"), F.col("_ccy")
    cell = (x * s, y * s, (x + 1) * s, (y + 1) * s)
    pieces = (explode_cells(boxed, "_c", s)
              .select("_ccx", "_ccy", "_key", G.clip_to_box("_geom", *cell).alias("_piece"))
              .filter(~G.is_empty("_piece")).checkpoint())
    edges = pieces.agg(F.min("_ccx"), F.min("_ccy"), F.max("_ccx"), F.max("_ccy")).first()
    if edges[0] is None:
        edges = (0, 0, 0, 0)
    # One more row of cells on every side stands for the outside.
    west, south, wide, high = edges[0] - 1, edges[1] - 1, edges[2] - edges[0] + 3, edges[3] - edges[1] + 3
    cells = layer.sparkSession.range(wide * high).select(
        (F.col("id") % wide + west).alias("_ccx"), (F.floor(F.col("id") / wide) + south).alias("_ccy"))
    repeated = F.when(F.col("_n") > 1, F.col("_piece"))
    found = (pieces.groupBy("_ccx", "_ccy", "_piece").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("_ccx", "_ccy")
             .agg(G.covered_twice(F.concat(F.collect_list("_piece"), F.collect_list(repeated)))
                  .alias("_twice"), G.union_all(F.collect_list("_piece")).alias("_once")))
    square = G.from_text(F.format_string("POLYGON((%1$s %2$s,%3$s %2$s,%3$s %4$s,%1$s %4$s,%1$s %2$s))",
                                         *[c.cast("string") for c in cell]))
    outside = ((x == west) | (y == south) | (x == west + wide - 1) | (y == south + high - 1))
    parts = (cells.join(found, ["_ccx", "_ccy"], "left")
             .select("_ccx", "_ccy", F.explode(F.array(
                 F.struct(F.lit("overlap").alias("kind"), F.col("_twice").alias("land")),
                 F.struct(F.lit("gap").alias("kind"), G.difference(square, "_once").alias("land"))))
                 .alias("_f"))
             .select("_ccx", "_ccy", "_f.kind", F.explode(G.polygons("_f.land")).alias("_part"))
             .withColumn("_area", G.area("_part")).filter(F.col("_area") > NOISE / 10)
             .withColumn("_outside", outside).withColumn("node", F.monotonically_increasing_id())
             .checkpoint())

    span = F.col("_span")
    spans = parts.select("node", "kind", "_ccx", "_ccy",
                         F.explode(G.side_spans("_part", *cell)).alias("_span")).select(
        "node", "kind", (span[0] % 2).alias("_way"), (span[0] >= 2).alias("_far"),
        F.when(span[0] == 2, x + 1).otherwise(x).alias("_x"),
        F.when(span[0] == 3, y + 1).otherwise(y).alias("_y"), span[1].alias("_from"), span[2].alias("_to"))
    near = spans.filter(~F.col("_far")).select(
        F.col("node").alias("dst"), "kind", "_way", "_x", "_y", F.col("_from").alias("_from2"),
        F.col("_to").alias("_to2"))
    links = (spans.filter("_far").join(near, ["kind", "_way", "_x", "_y"])
             .filter(F.least("_to", "_to2") - F.greatest("_from", "_from2") > NOISE)
             .select(F.col("node").alias("src"), "dst"))
    labels = connected_components(links, parts.select("node")).checkpoint()

    box = G.bounds("_part")
    whole = (parts.join(labels, "node").groupBy("component")
             .agg(F.first("kind").alias("kind"), F.sum("_area").alias("area"),
                  *[f(box[i]).alias(c) for i, (c, f) in enumerate(
                      (("xmin", F.min), ("ymin", F.min), ("xmax", F.max), ("ymax", F.max)))],
                  F.max("_outside").alias("_outside"))
             .filter(~F.col("_outside") & (F.col("area") > NOISE)).drop("_outside"))
    shared = G.intersection("_part", "_piece")
    involved = (parts.join(labels, "node").join(whole.select("component"), "component", "left_semi")
                .join(pieces.filter(F.col("_key").isNotNull()), ["_ccx", "_ccy"])
                .filter(F.when(F.col("kind") == "gap", G.length(shared)).otherwise(G.area(shared)) > NOISE)
                .groupBy("component").agg(F.array_sort(F.collect_set("_key")).alias("keys")))
    return whole.join(involved, "component", "left").select(
        "kind", "area", "xmin", "ymin", "xmax", "ymax",
        F.coalesce("keys", F.array().cast("array<string>")).alias("keys"))
