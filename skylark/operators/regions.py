"""Point-in-circle matching of posts to search regions, viewports and geohash cells.

assign_region is a range join. Instead of comparing every post with every
region, each region is expanded to the grid cells its circle's bounding box
touches; posts are joined to regions on their grid cell (an equi-join against
a small, broadcast table) and only those candidates get the exact haversine
test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions import geo as G
from skylark.operators.sizing import broadcast_if_small

CELL_DEGREES = 5.0
_LAT_CELLS = int(180 / CELL_DEGREES)
_LON_CELLS = int(360 / CELL_DEGREES)
_MARGIN_DEGREES = 0.01


def _lat_cell(lat):
    return F.least(F.floor((lat + 90.0) / CELL_DEGREES), F.lit(_LAT_CELLS - 1)).cast("int")


def _lon_cell(lon):
    return F.floor(F.pmod(lon + 180.0, F.lit(360.0)) / CELL_DEGREES).cast("int")


def region_cells(regions: DataFrame) -> DataFrame:
    """(region_id, lat_cell, lon_cell) for every grid cell a region's circle may reach.

    Each region yields distinct cells: at most one full turn of longitude cells.
    """
    lat, lon = F.col("center_lat"), F.col("center_lon")
    delta = F.col("radius_km") / G.EARTH_RADIUS_KM  # angular radius, radians
    delta_deg = F.degrees(delta) + _MARGIN_DEGREES
    lat_lo, lat_hi = lat - delta_deg, lat + delta_deg
    polar = (lat_lo <= -90.0) | (lat_hi >= 90.0) | (F.sin(delta) >= F.cos(F.radians(lat)))
    half = F.when(polar, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.sin(delta) / F.cos(F.radians(lat)))) + _MARGIN_DEGREES
    )
    lat_cells = F.sequence(
        F.greatest(F.lit(0), F.floor((lat_lo + 90.0) / CELL_DEGREES).cast("int")),
        F.least(F.lit(_LAT_CELLS - 1), F.floor((lat_hi + 90.0) / CELL_DEGREES).cast("int")),
    )
    lon_first = F.when(half >= 180.0, F.lit(0)).otherwise(F.floor((lon - half + 180.0) / CELL_DEGREES).cast("int"))
    lon_last = F.when(half >= 180.0, F.lit(_LON_CELLS - 1)).otherwise(
        F.least(lon_first + _LON_CELLS - 1, F.floor((lon + half + 180.0) / CELL_DEGREES).cast("int"))
    )
    lon_cells = F.transform(F.sequence(lon_first, lon_last), lambda k: F.pmod(k, F.lit(_LON_CELLS)))
    return (
        regions.select(
            "region_id", "center_lat", "center_lon", "radius_km",
            F.explode(lat_cells).alias("lat_cell"), lon_cells.alias("_lons"),
        )
        .select("region_id", "center_lat", "center_lon", "radius_km", "lat_cell", F.explode("_lons").alias("lon_cell"))
    )


def assign_region(points: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per (post, region) whose circle contains the post's point.

    points: post_id and point struct<lat, lon> (non-null).
    """
    cells = broadcast_if_small(region_cells(regions))
    p = points.select(
        "post_id",
        F.col("point.lat").alias("lat"),
        F.col("point.lon").alias("lon"),
    ).withColumn("lat_cell", _lat_cell(F.col("lat"))).withColumn("lon_cell", _lon_cell(F.col("lon")))
    d = G.haversine_km(F.col("lat"), F.col("lon"), F.col("center_lat"), F.col("center_lon"))
    return (
        p.join(cells, ["lat_cell", "lon_cell"])
        .select("post_id", "region_id", d.alias("distance_km"), "radius_km")
        .where(F.col("distance_km") <= F.col("radius_km"))
        .select("post_id", "region_id", "distance_km")
    )


def location_outside_region(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Posts whose point lies outside the circle of the region named by their country."""
    r = broadcast_if_small(regions.select("country", "center_lat", "center_lon", "radius_km"))
    d = G.haversine_km(F.col("point.lat"), F.col("point.lon"), F.col("center_lat"), F.col("center_lon"))
    return (
        points.join(r, "country")
        .select("post_id", "country", d.alias("distance_km"), "radius_km")
        .where(F.col("distance_km") > F.col("radius_km"))
        .select("post_id", "country", "distance_km")
    )


def in_viewport(lat, lon, south: float, west: float, north: float, east: float):
    """South/north bounds on latitude; two longitude ranges when the box crosses 180."""
    lat_ok = lat.between(south, north)
    if west <= east:
        return lat_ok & lon.between(west, east)
    return lat_ok & ((lon >= west) | (lon <= east))


def filter_viewport(points: DataFrame, south=-60.0, west=-120.0, north=20.0, east=-30.0) -> DataFrame:
    """Posts whose point lies in the viewport, with lat and lon."""
    return points.select("post_id", F.col("point.lat").alias("lat"), F.col("point.lon").alias("lon")).where(
        in_viewport(F.col("lat"), F.col("lon"), south, west, north, east)
    )


def with_geohash(points: DataFrame, precision: int = 2) -> DataFrame:
    """Geohash cell of each post's point."""
    return points.select("post_id", G.geohash(F.col("point.lat"), F.col("point.lon"), precision).alias("geohash"))

