"""Distributed spatial joins on a uniform grid.

Spark has no spatial join strategy: a join whose only condition is a geometry predicate plans as
a nested loop over all pairs. Here it becomes an equi-join instead (a partition-based spatial
merge join, Patel and DeWitt, SIGMOD 1996):

1. each row's bounding box is computed once; null and empty geometries get no cells;
2. both sides are exploded to the grid cells their boxes cover;
3. rows are equi-joined on the cell and must have closed, overlapping boxes;
4. a pair is kept only in the cell holding the lower-left corner of the boxes' overlap, so each
   pair appears once without a distinct and genuine duplicate rows survive (reference-point
   duplicate avoidance, Dittrich and Seeger, ICDE 2000);
5. the exact predicate runs last, in the JVM, on the surviving candidates.

Boxes of more than 16 cells a side would be copied to very many cells; one vertex typed in wrongly can
span the whole region. They go to coarser grids instead, each with cells 16 times as wide (boxes kept at
the quadtree level that fits their size, as in the size separation join, Koudas and Sevcik, SIGMOD
1997), and a pair meets on the grid of its larger box. Small boxes are therefore placed on a coarse grid
only if the other side has boxes of that size, which is found out by one distributed count.

When one side is small (its cell rows counted against a limit), only its key and box are
broadcast and its geometry is joined back by key, so a large polygon is never copied per cell.
Otherwise both sides shuffle on the cell and adaptive execution splits dense cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundwork.functions import geometry as G

# Row limit under which the cells of a side (key and box, about 50 bytes a row) are broadcast
# rather than shuffled.
BROADCAST_CELL_ROWS = 2_000_000

# Size limit under which rows that carry their geometry are broadcast.
BROADCAST_GEOMETRY_BYTES = 128 << 20


def fits(df: DataFrame, max_rows: int) -> bool:
    """Size check before a broadcast: True when df has at most max_rows rows."""
    return df.count() <= max_rows


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column whose value is worked out once a row.

    Spark puts a column's expression into every later filter on it, so a clip that is then tested for
    being valid, non-empty and having a box would run once for each test. Filters stay above an
    exploded array instead, and one of a single value leaves the rows as they are.
    """
    others = [c for c in df.columns if c != name]
    return df.select(*others, F.explode(F.array(value)).alias(name))


def with_box(df: DataFrame, geometry_col: str | Sequence[str], prefix: str) -> DataFrame:
    """Add the four box columns <prefix>x0, y0, x1, y1; rows without a box are dropped.

    A layer that already has its boxes can name their four columns instead of a geometry.
    """
    if not isinstance(geometry_col, str):
        named = zip(("x0", "y0", "x1", "y1"), geometry_col, strict=True)
        return (df.filter(F.col(geometry_col[0]).isNotNull())
                  .withColumns({f"{prefix}{c}": F.col(have) for c, have in named}))
    b = f"{prefix}bounds"
    return (with_once(df, b, G.bounds(geometry_col))
              .filter(F.col(b).isNotNull())
              .withColumns({f"{prefix}x0": F.col(b)[0], f"{prefix}y0": F.col(b)[1],
                            f"{prefix}x1": F.col(b)[2], f"{prefix}y1": F.col(b)[3]})
              .drop(b))


def explode_cells(df: DataFrame, prefix: str, cell_size: float | Column) -> DataFrame:
    """One row per grid cell covered by the row's box, as <prefix>cx, <prefix>cy."""
    s = cell_size if isinstance(cell_size, Column) else float(cell_size)
    return (df.withColumn(f"{prefix}cx", F.explode(F.sequence(
                F.floor(F.col(f"{prefix}x0") / s), F.floor(F.col(f"{prefix}x1") / s))))
              .withColumn(f"{prefix}cy", F.explode(F.sequence(
                F.floor(F.col(f"{prefix}y0") / s), F.floor(F.col(f"{prefix}y1") / s)))))


# Cells a side that a box covers at most (and one more) before it goes to the next coarser grid, which
# is also how many times wider the next grid's cells are.
GRID_STEP = 16

# The coarsest grid; boxes of over 100,000 km still fit it at cells of a metre.
_COARSEST = 7


def _grid(prefix: str, cell_size: float) -> Column:
    """Number of the grid that fits the row's box; 0 has cells of ``cell_size``."""
    wide = F.greatest(F.col(f"{prefix}x1") - F.col(f"{prefix}x0"),
                      F.col(f"{prefix}y1") - F.col(f"{prefix}y0"))
    fits_in = [wide > float(cell_size) * GRID_STEP ** (k + 1) for k in range(_COARSEST)]
    return sum((c.cast("int") for c in fits_in), F.lit(0))


def _side(grid: Column, cell_size: float) -> Column:
    """Width of the grid's cells, from a constant array: far cheaper per row than a power."""
    sides = [F.lit(float(cell_size) * GRID_STEP ** k) for k in range(_COARSEST + 1)]
    return F.get(F.array(*sides), grid)


def _place(df: DataFrame, prefix: str, cell_size: float, others: Sequence[int], left: bool
           ) -> DataFrame:
    """Rows per cell on the row's own grid and on every coarser grid in ``others``.

    <prefix>k packs the grid, which side's box is at home on it, and the cell in one number, which
    joins faster than several columns. Rows placed on a grid only for the other side's large boxes never
    meet each other there. Cells 2^29 apart share a number; no box reaches from one to the other.
    """
    own = F.col(f"{prefix}g")

    def spot(grid: Column, home: int) -> Column:
        return F.struct(grid.alias("g"), F.lit(home).alias("home"))

    if left and max(others, default=0) == 0:
        spread = df.withColumn("_spot", spot(own, 0))
    else:
        # Home 0: the left box is at home (the right one may be too). Home 1: only the right one is.
        away = F.transform(F.filter(F.array(*map(F.lit, others)), lambda g: g > own),
                           lambda g: spot(g, int(left)))
        at_home = F.array(spot(own, 0))
        if not left:
            at_home = F.when(own > 0, F.array(spot(own, 0), spot(own, 1))).otherwise(at_home)
        spread = df.withColumn("_spot", F.explode(F.concat(at_home, away)))
    cells = explode_cells(spread, prefix, _side(F.col("_spot")["g"], cell_size))
    key = (F.col("_spot")["g"] * 2 + F.col("_spot")["home"]).cast("long")
    for c in ("cx", "cy"):
        key = F.shiftleft(key, 29).bitwiseOR(F.col(f"{prefix}{c}").bitwiseAND((1 << 29) - 1))
    return cells.withColumn(f"{prefix}k", key).drop("_spot")


def _cell_count(prefix: str, cell_size: float) -> Column:
    """How many cells a row is placed in when it is copied to all coarser grids, at most."""
    side = _side(F.col(f"{prefix}g"), cell_size)
    x0, y0, x1, y1 = (F.floor(F.col(f"{prefix}{c}") / side) for c in ("x0", "y0", "x1", "y1"))
    twice = F.when(F.col(f"{prefix}g") > 0, 2).otherwise(1)
    return (x1 - x0 + 1) * (y1 - y0 + 1) * twice + 4 * _COARSEST


def _boxes_meet() -> Column:
    lx0, ly0, lx1, ly1 = (F.col(f"_l{c}") for c in ("x0", "y0", "x1", "y1"))
    rx0, ry0, rx1, ry1 = (F.col(f"_r{c}") for c in ("x0", "y0", "x1", "y1"))
    return (lx0 <= rx1) & (rx0 <= lx1) & (ly0 <= ry1) & (ry0 <= ly1)


def _cell_condition(cell_size: float | Column) -> Column:
    """Boxes that meet, with their overlap's lower left corner in the left row's cell."""
    s = cell_size if isinstance(cell_size, Column) else float(cell_size)
    return (_boxes_meet() & (F.floor(F.greatest("_lx0", "_rx0") / s) == F.col("_lcx"))
            & (F.floor(F.greatest("_ly0", "_ry0") / s) == F.col("_lcy")))


_HELPERS = tuple(f"_{side}{c}" for side in "lr" for c in ("x0", "y0", "x1", "y1", "cx", "cy", "g", "k"))


def _grids(boxed: DataFrame, prefix: str) -> list[int]:
    """The grids on which a side has boxes at home: a handful of numbers for any table."""
    return sorted(r[0] for r in boxed.select(f"{prefix}g").distinct().collect())


def box_pairs(left: DataFrame, right: DataFrame, left_geom: str | Sequence[str], right_geom: str,
              cell_size: float, right_key: str | None = None,
              broadcast_limit: int = BROADCAST_CELL_ROWS, any_size: bool = False,
              reach: float = 0.0, exact: Column | None = None) -> DataFrame:
    """All pairs of rows whose closed bounding boxes overlap, each pair once.

    With ``reach``, left boxes are widened by that much on every side first. ``exact`` is a further
    test of a pair, made only where the boxes overlap.

    Column names of the two sides must be disjoint. ``right_key``, when given, must identify right
    rows uniquely; it allows broadcasting only the right side's keys and boxes after a size check.
    Boxes of any size are taken on that way, and with ``any_size`` on the other way too, at the
    price of reading both sides once more to learn which sizes there are. Without it, both sides
    should have boxes of up to some hundred cells a side.
    """
    lboxed = with_box(left, left_geom, "_l")
    if reach:
        lboxed = lboxed.withColumns({f"_l{c}": F.col(f"_l{c}") + (reach if c[1] == "1" else -reach)
                                     for c in ("x0", "y0", "x1", "y1")})
    lboxed = lboxed.withColumn("_lg", _grid("_l", cell_size))
    rboxed = with_box(right, right_geom, "_r").withColumn("_rg", _grid("_r", cell_size))
    same = ((F.col("_lk") == F.col("_rk"))
            & _cell_condition(_side(F.shiftright("_lk", 59).cast("int"), cell_size)))
    if right_key is not None:
        sizes = rboxed.groupBy("_rg").agg(F.sum(_cell_count("_r", cell_size)).alias("cells"),
                                          F.sum(F.octet_length(right_geom)).alias("bytes")).collect()
        if sum(r["cells"] for r in sizes) <= broadcast_limit:
            boxes = rboxed.select(F.col(right_key).alias("_rkey"), "_rx0", "_ry0", "_rx1", "_ry1",
                                  "_rg")
            rcells = _place(boxes, "_r", cell_size, range(_COARSEST + 1), False)
            lcells = _place(lboxed, "_l", cell_size, sorted(r["_rg"] for r in sizes) or [0], True)
            pairs = lcells.join(F.broadcast(rcells), same)
            rows = rboxed.drop("_rx0", "_ry0", "_rx1", "_ry1", "_rg")
            small = sum(r["bytes"] or 0 for r in sizes) <= BROADCAST_GEOMETRY_BYTES
            pairs = pairs.join(F.broadcast(rows) if small else rows,
                               F.col("_rkey") == F.col(right_key)).drop("_rkey")
            return (pairs if exact is None else pairs.filter(exact)).drop(*_HELPERS)
    exact = F.lit(True) if exact is None else exact
    if any_size or right_key is not None:
        lgrids, rgrids = _grids(lboxed, "_l"), _grids(rboxed, "_r")
        if max(lgrids + rgrids, default=0) > 0:
            return (_place(lboxed, "_l", cell_size, rgrids, True)
                    .join(_place(rboxed, "_r", cell_size, lgrids, False), same & exact).drop(*_HELPERS))
    return (explode_cells(lboxed, "_l", cell_size)
            .join(explode_cells(rboxed, "_r", cell_size),
                  (F.col("_lcx") == F.col("_rcx")) & (F.col("_lcy") == F.col("_rcy"))
                  & _cell_condition(cell_size) & exact)
            .drop(*_HELPERS))


def spatial_join(left: DataFrame, right: DataFrame, left_geom: str = "geometry",
                 right_geom: str = "shape", cell_size: float = 50.0,
                 right_key: str | None = None, any_size: bool = False) -> DataFrame:
    """Inner join of rows whose geometries intersect as closed point sets (touching counts).

    ``any_size`` as in ``box_pairs``: for layers that may hold boxes of hundreds of cells a side.
    """
    return box_pairs(left, right, left_geom, right_geom, cell_size, right_key, any_size=any_size,
                     exact=G.intersects(left_geom, right_geom))


def matched_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], left_geom: str,
                 right_geom: str, cell_size: float, right_key: str | None = None,
                 any_size: bool = False) -> DataFrame:
    """Distinct values of ``keys`` of left rows that intersect at least one right row."""
    pairs = spatial_join(left, right, left_geom, right_geom, cell_size, right_key, any_size)
    return pairs.select(*keys).dropDuplicates()


def _null_safe_on(left: DataFrame, other: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(other[f"_m_{k}"])
        cond = c if cond is None else cond & c
    return cond


def spatial_semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      left_geom: str = "geometry", right_geom: str = "shape",
                      cell_size: float = 50.0, right_key: str | None = None) -> DataFrame:
    """Left rows that intersect some right row. ``keys`` must identify left rows up to copies."""
    m = matched_keys(left, right, keys, left_geom, right_geom, cell_size, right_key)
    m = m.select(*[F.col(k).alias(f"_m_{k}") for k in keys])
    return left.join(m, _null_safe_on(left, m, keys), "left_semi")


def spatial_anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      left_geom: str = "geometry", right_geom: str = "shape",
                      cell_size: float = 50.0, right_key: str | None = None,
                      any_size: bool = False) -> DataFrame:
    """Left rows that intersect no right row, touching included.

    Anti-joining cell by cell would be wrong (a row survives through any cell that lacks the
    other side), so matched left keys are found on the grid first and the unexploded left rows
    are then anti-joined on those keys. ``keys`` must identify left rows up to exact copies,
    which share their geometry and therefore their outcome; nulls in keys compare equal.
    """
    m = matched_keys(left, right, keys, left_geom, right_geom, cell_size, right_key, any_size)
    m = m.select(*[F.col(k).alias(f"_m_{k}") for k in keys])
    return left.join(m, _null_safe_on(left, m, keys), "left_anti")


def group_matches(left: DataFrame, right: DataFrame, keys: Sequence[str], left_geom: str,
                  right_geom: str, cell_size: float, aggs: Sequence[Column] = ()) -> DataFrame:
    """Distinct ``keys`` of left rows, with ``_hit``: whether the group meets a right row.

    Distinct and match in one pass: left rows are exploded to cells and left-outer-joined with the
    right side's cells under the exact predicate, then grouped by ``keys``. No surrogate row id is
    needed, and the left side is computed once. Rows sharing ``keys`` must share their geometry
    (e.g. a key holding the canonical geometry), so they share their outcome. ``aggs`` are extra
    aggregates over the group's pairs; right columns are null where nothing is met, and a pair
    meeting in several cells comes several times, so use min, max or first.
    """
    lcells = explode_cells(with_box(left, left_geom, "_l"), "_l", cell_size)
    rcells = explode_cells(with_box(right, right_geom, "_r"), "_r", cell_size)
    lx0, ly0, lx1, ly1 = (F.col(f"_l{c}") for c in ("x0", "y0", "x1", "y1"))
    rx0, ry0, rx1, ry1 = (F.col(f"_r{c}") for c in ("x0", "y0", "x1", "y1"))
    cond = ((F.col("_lcx") == F.col("_rcx")) & (F.col("_lcy") == F.col("_rcy"))
            & (lx0 <= rx1) & (rx0 <= lx1) & (ly0 <= ry1) & (ry0 <= ly1)
            & G.intersects(F.col(left_geom), F.col(right_geom)))
    joined = lcells.join(rcells, cond, "left")
    hit = F.max(F.col("_rx0").isNotNull()).alias("_hit")
    return joined.groupBy(*keys).agg(hit, *aggs)


def group_unmatched(left: DataFrame, right: DataFrame, keys: Sequence[str], left_geom: str,
                    right_geom: str, cell_size: float, aggs: Sequence[Column] = ()) -> DataFrame:
    """Distinct ``keys`` of left rows, kept when no row of the group meets a right row."""
    groups = group_matches(left, right.select(right_geom), keys, left_geom, right_geom, cell_size,
                           aggs)
    return groups.filter(~F.col("_hit")).drop("_hit")
