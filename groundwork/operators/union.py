"""Union areas, computed without gathering a layer in one place.

The area of a union is additive over disjoint cells of a grid, so each geometry is cut into the
cells its box covers, the pieces of one cell are unioned there, and the cell areas are summed.
The work for a cell is bounded by how much geometry lies in it, not by the size of the layer.
Exact copies of a piece are dropped before a cell's union (a set of pieces), which keeps a stack
of repeated rows from growing the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwork.functions import geometry as G
from groundwork.operators.spatial import explode_cells, with_box

UNION_CELL = 250.0


def cell_pieces(df: DataFrame, geometry_col: str, keep: Sequence[str],
                cell_size: float = UNION_CELL) -> DataFrame:
    """Each geometry cut to the grid cells its box covers: keep columns, _ucx, _ucy, _piece."""
    s = float(cell_size)
    cells = explode_cells(with_box(df, geometry_col, "_u"), "_u", s)
    cx, cy = F.col("_ucx"), F.col("_ucy")
    piece = G.clip_to_box(F.col(geometry_col), cx * s, cy * s, (cx + 1) * s, (cy + 1) * s)
    return cells.select(*keep, "_ucx", "_ucy", piece.alias("_piece"))


def cell_unions(df: DataFrame, geometry_col: str, group_cols: Sequence[str],
                cell_size: float = UNION_CELL) -> DataFrame:
    """Per group and cell, the union of the group's geometry inside the cell (``_union``)."""
    pieces = cell_pieces(df, geometry_col, group_cols, cell_size)
    return (pieces.groupBy(*group_cols, "_ucx", "_ucy")
                  .agg(G.union_all(F.collect_set("_piece")).alias("_union")))


def union_area(df: DataFrame, geometry_col: str, group_cols: Sequence[str] = (),
               cell_size: float = UNION_CELL, out: str = "union_area") -> DataFrame:
    """Area of the union of each group's geometries; overlaps count once."""
    unions = cell_unions(df, geometry_col, group_cols, cell_size)
    return unions.groupBy(*group_cols).agg(F.sum(G.area("_union")).alias(out))
