"""Row filters and per-row geometry transforms of the screening.

All of them are narrow: they never shuffle, and the geometry work runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundwork.functions import geometry as G

# Main zoning codes of the regional plan that designate residential land.
RESIDENTIAL_CODES = ("0100", "0101", "0102", "0103", "0104", "0105", "0110")

# Cadastral key carried by all public-domain strips (streets).
PLACEHOLDER_CAPAKEY = "00000A0000/00A000"


def clean_code(code: Column | str) -> Column:
    """A fixed-width code as compared: trailing blanks dropped, leading zeros kept."""
    c = F.col(code) if isinstance(code, str) else code
    return F.rtrim(c)


def is_residential(code: Column | str, codes: Iterable[str] = RESIDENTIAL_CODES) -> Column:
    """True for a residential code; null codes never match."""
    return F.coalesce(clean_code(code).isin(list(codes)), F.lit(False))


def filter_residential(zoning: DataFrame, codes: Sequence[str] = RESIDENTIAL_CODES,
                       code_col: str = "hoofdcode") -> DataFrame:
    """Keep rows whose code, trailing blanks removed, is one of ``codes``."""
    return zoning.filter(is_residential(code_col, codes)).withColumn(code_col, clean_code(code_col))


def usable(geometry: Column | str, drop_empty: bool = True) -> Column:
    """Not null, valid under OGC simple features and, with drop_empty, not empty."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    cond = g.isNotNull() & F.coalesce(G.is_valid(g), F.lit(False))
    if drop_empty:
        cond = cond & ~F.coalesce(G.is_empty(g), F.lit(True))
    return cond


def filter_valid(layer: DataFrame, geometry_col: str = "geometry",
                 drop_empty: bool = True) -> DataFrame:
    """Keep rows with valid (and by default non-empty) geometry; null fails."""
    return layer.filter(usable(geometry_col, drop_empty))


def filter_min_area(layer: DataFrame, geometry_col: str = "geometry",
                    min_area: float = 300.0, area_col: str = "area") -> DataFrame:
    """Keep rows of usable geometry whose planar area is strictly above ``min_area``."""
    return (filter_valid(layer, geometry_col)
            .withColumn(area_col, G.area(geometry_col))
            .filter(F.col(area_col) > F.lit(float(min_area))))


def select_zones(zones: DataFrame, project_ids: DataFrame | Sequence[int] | None = None,
                 id_col: str = "id") -> DataFrame:
    """Zones whose id is listed, each once; all zones without a list.

    A list may be a Python sequence or a one-column DataFrame of ids (joined as a semi join, so a
    long list is never collected to the driver).
    """
    if project_ids is None:
        return zones
    if isinstance(project_ids, DataFrame):
        ids = project_ids.select(F.col(project_ids.columns[0]).alias("_sel_id")).dropna()
        return zones.join(ids, zones[id_col] == ids["_sel_id"], "left_semi")
    return zones.filter(F.col(id_col).isin(list(project_ids)))


def repair_geometries(layer: DataFrame, geometry_col: str = "geometry") -> DataFrame:
    """Repair invalid geometries by ring-crossing parity; valid and null ones pass unchanged."""
    return layer.withColumn(geometry_col, G.make_valid(geometry_col))


def promote_to_multi(layer: DataFrame, geometry_col: str = "geometry") -> DataFrame:
    """Wrap single geometries in their multi type; multis and collections pass unchanged."""
    return layer.withColumn(geometry_col, G.multi(geometry_col))


def with_canonical(df: DataFrame, geometry_col: str = "geometry",
                   out: str = "geometry_key") -> DataFrame:
    """Add the canonical form of the geometry: equal exactly for shapes equal up to ring start,
    ring direction and part order."""
    return df.withColumn(out, G.canonical(geometry_col))


def distinct_features(layer: DataFrame, keys: Sequence[str], geometry_col: str = "geometry",
                      count_col: str | None = None) -> DataFrame:
    """One row per distinct keys and canonical geometry; nulls form one group value.

    With ``count_col`` the number of input rows in each group is added. The group's geometry is
    one of its members' (all equal up to ring start, direction and part order).
    """
    keyed = with_canonical(layer, geometry_col, "_gkey")
    group = [*keys, "_gkey"]
    others = [c for c in keyed.columns if c not in group]
    aggs = [F.first(c, ignorenulls=False).alias(c) for c in others]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return keyed.groupBy(*group).agg(*aggs).drop("_gkey")


def stamp_audit(df: DataFrame, user_id: str | None, created_at=None) -> DataFrame:
    """Add created_by and one created_at for the whole statement (default: statement time)."""
    ts = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    return df.withColumns({"created_by": F.lit(user_id).cast("string"), "created_at": ts})
