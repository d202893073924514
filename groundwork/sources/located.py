"""Layers written so that nearby rows lie together.

A layer is sorted by the place of its rows along a Hilbert curve, which passes through every cell of
a square before it leaves it, and stored with each row's bounding box. Parquet keeps the range of every
column per file and row group, so a filter on the box makes Spark skip all but the parts near the
place asked for. No index has to be kept up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundwork.functions.geometry import hilbert_place
from groundwork.sources.layers import GEOMETRY_COLUMN, with_bbox
from groundwork.sources.warehouse import Warehouse

# Columns of a row's bounding box.
BOX = ("xmin", "ymin", "xmax", "ymax")

# The curve runs through 2^16 x 2^16 cells over the layer's extent.
_BITS = 16

# Size of a row group; smaller ones are skipped more precisely.
ROW_GROUP_BYTES = 8 << 20


def write_located(wh: Warehouse, name: str, layer: DataFrame) -> None:
    """Write a layer with its boxes in curve order, replacing an earlier one.

    All columns and rows are kept; rows without a box come last. The sort is a range shuffle on the
    curve, so each file holds one stretch of it whatever the size of the layer.
    """
    boxed = with_bbox(layer, GEOMETRY_COLUMN[name])
    x0, y0, x1, y1 = boxed.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    cells = (1 << _BITS) - 1

    def cell(low: str, high: str, least: float | None, most: float | None) -> Column:
        width = ((most or 0.0) - (least or 0.0)) or 1.0
        return F.floor(((F.col(low) + F.col(high)) / 2 - F.lit(least or 0.0)) / width * cells)

    place = hilbert_place(cell("xmin", "xmax", x0, x1), cell("ymin", "ymax", y0, y1), _BITS)
    (boxed.withColumn("_place", F.when(F.col("xmin").isNotNull(), place))
     .repartitionByRange(F.asc_nulls_last("_place")).sortWithinPartitions(F.asc_nulls_last("_place"))
     .drop("_place").write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)
     .parquet(wh.path(name)))


def read_near(wh: Warehouse, name: str, xmin: float, ymin: float, xmax: float, ymax: float
              ) -> DataFrame:
    """Rows of a located layer whose box shares a point with the given one; the rest is skipped."""
    return wh.read(name).filter((F.col("xmin") <= xmax) & (F.col("xmax") >= xmin)
                                & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin))
