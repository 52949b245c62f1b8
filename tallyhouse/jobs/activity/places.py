"""Geospatial searches on user home locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.common import job
from tallyhouse.jobs.search.inputs import saved_searches
from tallyhouse.operators.spatial import points_in_circles, points_in_polygons
from tallyhouse.sources.tables import load_table


@job
def users_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who live within each saved search radius, with their distance to its centre."""
    circles = saved_searches(spark, data_dir, "radius").select(
        "search_id", "centre", "radius_km"
    )
    matches = points_in_circles(
        _load_home_locations(spark, data_dir), "home", circles, "centre", "radius_km"
    )
    return matches.select("search_id", "user_id", "distance_km")


@job
def users_in_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who live inside each saved polygon."""
    polygons = saved_searches(spark, data_dir, "polygon").select("search_id", "corners")
    matches = points_in_polygons(
        _load_home_locations(spark, data_dir), "home", polygons, "corners"
    )
    return matches.select("search_id", "user_id")


def _load_home_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "app_users").select("user_id", "home")
