"""Geospatial functions on points, represented as structs of ``lon`` and ``lat`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    get,
    least,
    lit,
    radians,
    sin,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0088


def is_finite_point(point: Column) -> Column:
    return is_finite(point["lon"]) & is_finite(point["lat"])


def has_valid_coordinates(point: Column) -> Column:
    """Check whether longitude and latitude are within their valid ranges."""
    return point["lon"].between(-180, 180) & point["lat"].between(-90, 90)


def unit_vector(point: Column) -> list[Column]:
    """Convert a point to Cartesian x, y and z coordinates on the unit sphere."""
    lon = radians(point["lon"])
    lat = radians(point["lat"])
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(b[axis] - a[axis]) / 2), 2)

    lon_term = cos(radians(a["lat"])) * cos(radians(b["lat"])) * haversine("lon")
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine("lat") + lon_term, lit(1.0))))
    )


def ring_edges(vertices: Column) -> Column:
    """Return the edges of a polygon ring as structs of ``south`` and ``north`` endpoints."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = get(vertices, (index + 1) % size(vertices))
        is_northward = vertex["lat"] <= next_vertex["lat"]
        return struct(
            when(is_northward, vertex).otherwise(next_vertex).alias("south"),
            when(is_northward, next_vertex).otherwise(vertex).alias("north"),
        )

    return transform(vertices, build_edge)


def is_inside_polygon(point: Column, edges: Column) -> Column:
    """Check whether a ray cast east from ``point`` crosses an odd number of ``ring_edges``."""

    def intersects_ray(edge: Column) -> Column:
        south, north = edge["south"], edge["north"]
        intersection_lon = south["lon"] + try_divide(
            (north["lon"] - south["lon"]) * (point["lat"] - south["lat"]),
            north["lat"] - south["lat"],
        )
        spans_latitude = (south["lat"] <= point["lat"]) & (point["lat"] < north["lat"])
        return spans_latitude & (intersection_lon > point["lon"])

    return size(F.filter(edges, intersects_ray)) % 2 == 1
