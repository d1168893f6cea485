"""Geometry as native column expressions: hexagonal cells and planar distance.

Hexagonal cells
---------------
Points are binned into hexagons (Carr et al., "Scatterplot matrix techniques
for large N", JASA 1987) on a cylindrical equal-area projection.  The cell
area at resolution ``res`` is the mean area of a hexagonal global grid with
aperture 7, ``4 pi R^2 / (2 + 120 * 7^res)``; at resolution 9 that is about
0.105 km2 (edge about 201 m).

In projected units ``u = radians(lon) * ku`` and ``v = sin(radians(lat)) * kv``
the hexagon centres form two offset integer lattices; a point belongs to the
nearer of the two candidate centres in the metric ``du^2 + 3 dv^2``.  The cell
id packs the resolution and the doubled centre coordinates into a bigint:
``res * 2^56 + (row + 2^27) * 2^28 + (col + 2^27)``.

Everything is built from ``radians``, ``sin`` and ``floor``, so it runs inside
whole-stage codegen with no Python in the hot path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371007.2
STANDARD_PARALLEL_DEG = 45.0
_OFFSET = 1 << 27
_ROW_SHIFT = 1 << 28
_RES_SHIFT = 1 << 56


def hex_scales(res: int = 9, phi0_deg: float = STANDARD_PARALLEL_DEG) -> tuple[float, float]:
    """Projection factors ``(ku, kv)`` for a resolution and standard parallel."""
    area = 4 * math.pi * EARTH_RADIUS_M**2 / (2 + 120 * 7**res)
    edge = math.sqrt(2 * area / (3 * math.sqrt(3)))
    phi0 = math.radians(phi0_deg)
    ku = EARTH_RADIUS_M * math.cos(phi0) / (math.sqrt(3) * edge)
    kv = EARTH_RADIUS_M / (3 * edge * math.cos(phi0))
    return ku, kv


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _axes_of_projected(u: Column, v: Column) -> tuple[Column, Column]:
    """Doubled centre coordinates of the nearer candidate centre (A on a tie)."""
    au, av = F.floor(u + 0.5), F.floor(v + 0.5)
    bu, bv = F.floor(u) + 0.5, F.floor(v) + 0.5
    take_a = (u - au) * (u - au) + 3 * (v - av) * (v - av) <= (u - bu) * (u - bu) + 3 * (v - bv) * (v - bv)
    col = F.when(take_a, 2 * au).otherwise(2 * bu).cast("long")
    row = F.when(take_a, 2 * av).otherwise(2 * bv).cast("long")
    return col, row


def hex_axes(lat, lon, res: int = 9, phi0_deg: float = STANDARD_PARALLEL_DEG) -> tuple[Column, Column]:
    """Doubled centre coordinates ``(col, row)`` of the hexagon holding each point."""
    ku, kv = hex_scales(res, phi0_deg)
    return _axes_of_projected(F.radians(_col(lon)) * F.lit(ku), F.sin(F.radians(_col(lat))) * F.lit(kv))


def cell_from_axes(col: Column, row: Column, res: int = 9) -> Column:
    """Pack doubled centre coordinates into a cell id."""
    return (
        F.lit(res * _RES_SHIFT).cast("long")
        + (row + F.lit(_OFFSET)) * F.lit(_ROW_SHIFT)
        + (col + F.lit(_OFFSET))
    )


def hex_cell(lat, lon, res=9, phi0_deg: float = STANDARD_PARALLEL_DEG) -> Column:
    """Cell id (bigint) of the point; NULL when either coordinate is NULL.

    ``res`` is a resolution of this hexagonal grid, or any function
    ``(lat, lon) -> Column`` that gives another cell id (for example an H3
    expression where one is available); every cell-based operator accepts
    either form.
    """
    if callable(res):
        return res(_col(lat), _col(lon))
    col, row = hex_axes(lat, lon, res, phi0_deg)
    return cell_from_axes(col, row, res)


def with_hex_cell(df, lat: str = "lat", lon: str = "lon", name: str = "cell", res=9,
                  phi0_deg: float = STANDARD_PARALLEL_DEG):
    """``df`` with the cell id of ``(lat, lon)`` as column ``name``.

    Same value as :func:`hex_cell`, but the projected coordinates are
    computed once per row in their own projection (the optimizer keeps a
    projection whose non-trivial outputs are used several times), instead of
    re-evaluating ``sin`` and ``radians`` inside every term.  Use it on the
    large sample tables.
    """
    if callable(res):
        return df.withColumn(name, res(F.col(lat), F.col(lon)))
    ku, kv = hex_scales(res, phi0_deg)
    projected = df.withColumn("_hex_u", F.radians(F.col(lon)) * F.lit(ku)).withColumn(
        "_hex_v", F.sin(F.radians(F.col(lat))) * F.lit(kv)
    )
    cell = cell_from_axes(*_axes_of_projected(F.col("_hex_u"), F.col("_hex_v")), res)
    return projected.withColumn(name, cell).drop(
        "_hex_u", "_hex_v"
    )


def cell_axes(cell) -> tuple[Column, Column]:
    """Inverse of :func:`cell_from_axes`: ``(col, row)`` of a cell id."""
    c = _col(cell)
    mask = F.lit(_ROW_SHIFT - 1).cast("long")
    low = c.bitwiseAND(mask)
    high = F.shiftright(c, 28).bitwiseAND(mask)
    return (low - F.lit(_OFFSET)).cast("long"), (high - F.lit(_OFFSET)).cast("long")


def hex_distance(col_a, row_a, col_b, row_b) -> Column:
    """Grid distance (number of steps) between two hexagons in doubled
    coordinates, where the six neighbours of a centre sit at (+-2, 0) and
    (+-1, +-1): ``|dr|`` when ``|dc| <= |dr|``, else ``(|dc| + |dr|) / 2``."""
    dc = F.abs(_col(col_a) - _col(col_b))
    dr = F.abs(_col(row_a) - _col(row_b))
    return F.when(dc <= dr, dr).otherwise((dc + dr) / 2).cast("long")


def planar_distance(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance in degrees, ``sqrt(dlat^2 + dlon^2)``; no latitude
    scaling and no wrap at 180 degrees."""
    dlat = _col(lat1) - _col(lat2)
    dlon = _col(lon1) - _col(lon2)
    return F.sqrt(dlat * dlat + dlon * dlon)
