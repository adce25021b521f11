"""Jobs over the city master data and its CSV feed, and weighted sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.config import new_run_dir, use_utc
from gridpulse.operators import quality, sampling
from gridpulse.plans.defaults import most_populous_name
from gridpulse.sources import city_feed
from gridpulse.sources.tables import read_cities, read_city_feed


def scan_cities(spark: SparkSession, base: str) -> DataFrame:
    return city_feed.scan_cities(read_cities(spark, base))


def load_city_feed(spark: SparkSession, base: str) -> DataFrame:
    """Good feed lines as typed rows; bad lines go to a quarantine table."""
    good, bad = city_feed.load_city_feed(read_city_feed(spark, base))
    bad.write.parquet(new_run_dir(spark, "city_feed_quarantine"))
    return good


def refresh_cities(spark: SparkSession, base: str) -> DataFrame:
    """Writes the refreshed city table to a new location and reads it back."""
    good, bad = city_feed.load_city_feed(read_city_feed(spark, base))
    run = new_run_dir(spark, "refresh_cities")
    bad.write.parquet(f"{run}/quarantine")
    city_feed.refresh_cities(read_cities(spark, base), good).write.parquet(f"{run}/cities")
    return spark.read.parquet(f"{run}/cities")


def city_master_quality(spark: SparkSession, base: str) -> DataFrame:
    return quality.city_master_quality(read_cities(spark, base))


def find_city_by_name(spark: SparkSession, base: str) -> DataFrame:
    cities = read_cities(spark, base)
    return quality.find_city_by_name(cities, most_populous_name(cities))


def total_weight(spark: SparkSession, base: str) -> DataFrame:
    return sampling.total_weight(read_cities(spark, base))


def cumulative_weight(spark: SparkSession, base: str) -> DataFrame:
    return sampling.cumulative_weight(read_cities(spark, base))


def weighted_sample(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return sampling.weighted_sample(spark, read_cities(spark, base), n=100_000, seed=42)
