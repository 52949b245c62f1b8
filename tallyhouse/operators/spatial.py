"""Point-in-circle and point-in-polygon spatial joins, implemented as equi-joins on grid cells.

Each shape uses a grid resolution suited to its size, so it covers few cells and produces few
false candidates. Cell sizes are powers of two, and each point is indexed in every grid in use.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sin,
    size,
)

from tallyhouse.functions import geo
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.joins import probe_join
from tallyhouse.plans.lineage import materialize

_MIN_CELL_SIZE = 2.0**-20
_CELLS_ACROSS_POLYGON = 16
_ROUNDING_MARGIN = 1e-9


def points_in_circles(
    points_df: DataFrame,
    point_col: str,
    circles_df: DataFrame,
    center_col: str,
    radius_km_col: str,
) -> DataFrame:
    """Join each circle to the points on or inside it, adding ``distance_km``.

    Uses a 3D grid over the unit sphere, so the poles and the antimeridian need no special handling.
    """
    radius = col(radius_km_col)
    valid_circles_df = circles_df.filter(
        geo.has_valid_coordinates(col(center_col)) & is_finite(radius) & (radius >= 0)
    )
    angle = least(radius / geo.EARTH_RADIUS_KM, lit(math.pi))
    chord = 2 * sin(angle / 2) + _ROUNDING_MARGIN
    bbox = [
        (coord - chord, coord + chord) for coord in geo.unit_vector(col(center_col))
    ]
    valid_points_df = points_df.filter(geo.has_valid_coordinates(col(point_col)))
    return (
        _join_on_cells(
            valid_points_df,
            geo.unit_vector(col(point_col)),
            _explode_to_grid_cells(valid_circles_df, bbox, chord / 2),
        )
        .withColumn("distance_km", geo.distance_km(col(center_col), col(point_col)))
        .filter(col("distance_km") <= radius)
    )


def points_in_polygons(
    points_df: DataFrame, point_col: str, polygons_df: DataFrame, vertices_col: str
) -> DataFrame:
    """Join each polygon to the points inside it using planar geometry, dropping ``vertices_col``.

    Each cell keeps only the edges that intersect its grid row, so containment tests read few edges.
    """
    ring = col(vertices_col)
    valid_polygons_df = polygons_df.filter(
        (size(ring) >= 3) & forall(ring, geo.is_finite_point)
    )
    bbox = [(array_min(ring[axis]), array_max(ring[axis])) for axis in ("lon", "lat")]
    cell_widths = (
        high / _CELLS_ACROSS_POLYGON - low / _CELLS_ACROSS_POLYGON for low, high in bbox
    )
    cells_df = _explode_to_grid_cells(
        valid_polygons_df.withColumn("_edges", geo.ring_edges(ring)),
        bbox,
        greatest(*cell_widths),
    )

    def intersects_grid_row(edge: Column) -> Column:
        return col("_cell_1").between(
            _cell_index(edge["south"]["lat"]), _cell_index(edge["north"]["lat"])
        )

    cells_df = cells_df.withColumn(
        "_edges", F.filter("_edges", intersects_grid_row)
    ).drop(vertices_col)
    point = col(point_col)
    return (
        _join_on_cells(
            points_df.filter(geo.is_finite_point(point)),
            [point.lon, point.lat],
            cells_df,
        )
        .filter(geo.is_inside_polygon(point, col("_edges")))
        .drop("_edges")
    )


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / col("_cell_size"))


def _explode_to_grid_cells(
    shapes_df: DataFrame, bbox: Sequence[tuple[Column, Column]], min_cell_size: Column
) -> DataFrame:
    """Return one row per shape and bounding box cell, rounding cell size up to a power of four."""
    exponent = ceil(log2(greatest(min_cell_size, lit(_MIN_CELL_SIZE))) / 2) * 2
    cells_df = shapes_df.withColumn("_cell_size", F.pow(2.0, exponent))
    for axis, (low, high) in enumerate(bbox):
        cells_df = cells_df.withColumn(
            f"_cell_{axis}", explode(sequence(_cell_index(low), _cell_index(high)))
        )
    return cells_df


def _join_on_cells(
    points_df: DataFrame, coordinates: Sequence[Column], cells_df: DataFrame
) -> DataFrame:
    cells_df = materialize(cells_df)
    cell_sizes = cells_df.agg(collect_set("_cell_size")).scalar()
    cell_indices = {
        f"_cell_{axis}": _cell_index(value) for axis, value in enumerate(coordinates)
    }
    join_keys = ["_cell_size", *cell_indices]
    indexed_points_df = (
        points_df.withColumn("_grids", cell_sizes)
        .withColumn("_cell_size", explode("_grids"))
        .withColumns(cell_indices)
        .drop("_grids")
    )
    return probe_join(indexed_points_df, cells_df, join_keys).drop(*join_keys)
