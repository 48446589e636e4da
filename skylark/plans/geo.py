"""Geographic jobs: region matching, viewports, geohash cells and location checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions import geo as G
from skylark.operators import regions
from skylark.plans import sql_fragments as Q
from skylark.plans.inputs import Inputs


def _points(inp: Inputs, *extra: str) -> DataFrame:
    return inp.posts.select("post_id", *extra, G.parse_location(F.col("location")).alias("point")).where(
        F.col("point").isNotNull()
    )


def assign_region(spark: SparkSession, folder: str) -> DataFrame:
    """Every (post, search circle) pair whose circle contains the post's point."""
    inp = Inputs(spark, folder)
    return regions.assign_region(_points(inp), inp.table("geo_regions"))


def location_outside_region(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose point lies outside the circle of their own country."""
    inp = Inputs(spark, folder)
    return regions.location_outside_region(_points(inp, "country"), inp.table("geo_regions"))


def filter_viewport(spark: SparkSession, folder: str, south=-60.0, west=-120.0, north=20.0, east=-30.0) -> DataFrame:
    """Posts whose point lies inside the viewport."""
    return regions.filter_viewport(_points(Inputs(spark, folder)), south, west, north, east)


def with_geohash(spark: SparkSession, folder: str, precision: int = 2) -> DataFrame:
    """Geohash cell of every post with a readable location."""
    return regions.with_geohash(_points(Inputs(spark, folder)), precision)


# Reference SQL (DuckDB, tables registered as views by name).
_POINTS = f"SELECT post_id, country, {Q.parse_point('location')} AS point FROM posts"


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


ASSIGN_REGION_SQL = f"""
SELECT post_id, region_id, distance_km FROM (
  SELECT p.post_id, g.region_id, g.radius_km,
    {_haversine('p.point.lat', 'p.point.lon', 'g.center_lat', 'g.center_lon')} AS distance_km
  FROM ({_POINTS}) p, geo_regions g WHERE p.point IS NOT NULL
) WHERE distance_km <= radius_km
"""
LOCATION_OUTSIDE_REGION_SQL = f"""
SELECT post_id, country, distance_km FROM (
  SELECT p.post_id, p.country, g.radius_km,
    {_haversine('p.point.lat', 'p.point.lon', 'g.center_lat', 'g.center_lon')} AS distance_km
  FROM ({_POINTS}) p JOIN geo_regions g ON g.country = p.country WHERE p.point IS NOT NULL
) WHERE distance_km > radius_km
"""
FILTER_VIEWPORT_SQL = f"""
SELECT post_id, point.lat AS lat, point.lon AS lon FROM ({_POINTS})
WHERE point IS NOT NULL AND point.lat BETWEEN -60 AND 20 AND point.lon BETWEEN -120 AND -30
"""
WITH_GEOHASH_SQL = f"""
SELECT post_id, {Q.geohash('point.lat', 'point.lon', 2)} AS geohash FROM ({_POINTS}) WHERE point IS NOT NULL
"""
