"""Analyses of the stored window series over their current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import use_utc
from gridpulse.functions.timeutil import before
from gridpulse.operators import analytics, regions, store, windows
from gridpulse.sources.messages import decode_readings
from gridpulse.sources.tables import read_cities, read_messages, read_power_windows


def _current(spark: SparkSession, base: str) -> DataFrame:
    """Current (timewindow, city_id, power) rows; copies at a key are
    identical, so resolving on these columns alone reads less."""
    use_utc(spark)
    writes = read_power_windows(spark, base).select("timewindow", "city_id", "power", "written_at", "batch_id")
    return store.upsert_by_key(writes)


def power_share_of_total(spark: SparkSession, base: str) -> DataFrame:
    return analytics.power_share_of_total(_current(spark, base))


def peak_window_per_city(spark: SparkSession, base: str) -> DataFrame:
    return analytics.peak_window_per_city(_current(spark, base))


def city_power_stats(spark: SparkSession, base: str) -> DataFrame:
    return analytics.city_power_stats(_current(spark, base))


def moving_average_power(spark: SparkSession, base: str) -> DataFrame:
    return analytics.moving_average_power(_current(spark, base), 60)


def power_deltas(spark: SparkSession, base: str) -> DataFrame:
    return analytics.power_deltas(_current(spark, base))


def top_cities_per_window(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_cities_per_window(_current(spark, base), 10)


def total_power_per_window(spark: SparkSession, base: str) -> DataFrame:
    return analytics.total_power_per_window(_current(spark, base), read_cities(spark, base))


def power_trend(spark: SparkSession, base: str) -> DataFrame:
    return analytics.power_trend(_current(spark, base))


def anomalous_windows(spark: SparkSession, base: str) -> DataFrame:
    return analytics.anomalous_windows(_current(spark, base), 3.0)


def approx_power_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_power_quantiles(_current(spark, base))


def city_load_clusters(spark: SparkSession, base: str) -> DataFrame:
    return analytics.city_load_clusters(_current(spark, base), read_cities(spark, base), k=4)


def forecast_city_power(spark: SparkSession, base: str) -> DataFrame:
    """Predicts five windows after the newest ones, which messages may hold that no stored window covers yet.

    Of the messages, only windows that lie wholly in their time span count.
    """
    current, messages = _current(spark, base), read_messages(spark, base)
    first, last = messages.agg(F.min("timestamp")).scalar(), messages.agg(F.max("timestamp")).scalar()
    whole = (before(F.col("timewindow"), "15 seconds") >= first) & (F.col("timewindow") <= last)
    sums = windows.sliding_power(decode_readings(messages), "15 seconds", "1 second").where(whole)
    return analytics.forecast_city_power(analytics.continued(current, sums), history=60, horizon=5)


def regional_power(spark: SparkSession, base: str) -> DataFrame:
    """Power drawn within 25 km of each city in every stored window."""
    use_utc(spark)
    return regions.regional_power(store.upsert_by_key(read_power_windows(spark, base)))
