"""Population-weighted sampling of cities, as the reading producer picks
which city reports next, at any number of draws.

Each city owns an interval (lo, hi] of the population line in city id
order.  A draw is an integer uniform on [1, total] derived from a hash of
(seed, draw id), so results do not depend on partitioning.  Draws find
their city by an equi-join on a bucket of the line plus the interval test:
each interval is listed once per bucket it overlaps, so the interval side
has at most (cities + buckets) rows and every draw meets few candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import series

ID_CHUNK = 1_000_000
BUCKETS = 65_536


def _weight() -> F.Column:
    return F.greatest(F.coalesce(F.col("population").cast("long"), F.lit(0)), F.lit(0)).alias("weight")


def total_weight(cities: DataFrame) -> DataFrame:
    """One row: the 64-bit sum of positive populations."""
    return cities.agg(F.coalesce(F.sum(_weight()), F.lit(0)).cast("long").alias("total"))


def cumulative_weight(cities: DataFrame) -> DataFrame:
    """Each city's interval (lo, hi] of the population line, in id order."""
    weights = cities.select("city_id", _weight())
    run = series.running_total(weights, [], "city_id", ID_CHUNK, "weight", "hi", "pos")
    return run.select("city_id", "weight", (F.col("hi") - F.col("weight")).cast("long").alias("lo"),
                      F.col("hi").cast("long").alias("hi"))


def draw_points(spark: SparkSession, n: int, seed: int, total) -> DataFrame:
    """``n`` draws (draw_id, p) with p uniform on [1, total]."""
    h = F.xxhash64(F.lit(int(seed)), F.col("id"))
    return spark.range(0, int(n)).select(F.col("id").alias("draw_id"),
                                         (F.pmod(h, total) + 1).alias("p"))


def weighted_sample(spark: SparkSession, cities: DataFrame, n: int = 100_000,
                    seed: int = 42) -> DataFrame:
    """``n`` draws with replacement, each picking a city with probability
    weight / total: (draw_id, city_id)."""
    if n < 0:
        raise ValueError("n must not be negative")
    intervals = cumulative_weight(cities).where(F.col("weight") > 0)
    total = total_weight(cities).scalar()
    width = F.greatest(F.lit(1), F.ceil(total / F.lit(BUCKETS)).cast("long"))
    bucketed = intervals.select(
        "city_id", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / width).cast("long"),
                             F.floor((F.col("hi") - 1) / width).cast("long"))).alias("bucket"))
    draws = draw_points(spark, n, seed, total)
    draws = draws.select("draw_id", "p", F.floor((F.col("p") - 1) / width).cast("long").alias("bucket"))
    hit = draws.join(bucketed, "bucket").where((F.col("p") > F.col("lo")) & (F.col("p") <= F.col("hi")))
    return hit.select("draw_id", "city_id")
