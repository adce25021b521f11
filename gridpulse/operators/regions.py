"""Power drawn in the surroundings of each city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
PLACE = ["lat", "lon"]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places, in degrees, on a sphere."""
    a, b = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    turn = F.radians(lon2.cast("double") - lon1.cast("double"))
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_places(places: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (lat, lon, near_lat, near_lon) of distinct places at most ``radius_km`` apart, each with itself too.

    Places lie in cubes through the globe that are as wide as the radius, so near ones are in the same or in adjacent cubes.  Neither
    the poles nor the date line need care.
    """
    width = max(radius_km, 1.0) * 1.000001
    lat, lon = F.radians(F.col("lat").cast("double")), F.radians(F.col("lon").cast("double"))
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    cells = places.select(*PLACE, *[F.floor(at * EARTH_KM / width).alias(name) for name, at in axes.items()])
    around = cells.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), *axes)
    for name in axes:
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    same = (F.col("lat") == F.col("near_lat")) & (F.col("lon") == F.col("near_lon"))
    near = great_circle_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon")) <= radius_km
    return cells.join(around, list(axes)).where(same | near).select(*PLACE, "near_lat", "near_lon")


def regional_power(current: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Number and power of the rows of the same window that lie within ``radius_km`` of each row, itself included.

    Cities keep their places from window to window, so distances are measured once for each pair of distinct places.  Each window's
    power is summed by place first.  A row without a position has nulls and is near no other.
    """
    if not radius_km >= 0:
        raise ValueError(f"radius must not be negative, got {radius_km!r}")
    rows = current.select("timewindow", "city_id", "power", *PLACE)
    placed = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    sums = placed.groupBy("timewindow", *PLACE).agg(F.count(F.lit(1)).alias("n"), F.sum("power").alias("kw"))
    around = (sums.join(near_places(placed.select(*PLACE).distinct(), radius_km), PLACE)
              .groupBy("timewindow", F.col("near_lat").alias("lat"), F.col("near_lon").alias("lon"))
              .agg(F.sum("n").alias("nearby_cities"), F.sum("kw").alias("nearby_power")))
    return rows.join(around, ["timewindow", *PLACE], "left").select("timewindow", "city_id", "power", "nearby_cities", "nearby_power")
