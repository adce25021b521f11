"""Data-derived defaults for job parameters, as lazy scalar subqueries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def busiest_city(writes: DataFrame) -> Column:
    """The city with the most stored writes (smaller id on ties)."""
    counts = writes.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("city_id")).limit(1).select("city_id").scalar()


def newest_window_ms(writes: DataFrame) -> Column:
    """Epoch ms of the newest stored window time."""
    return writes.agg(F.unix_millis(F.max("timewindow"))).scalar()


def most_populous_name(cities: DataFrame) -> Column:
    """The name of the most populous named city, as a person might type it:
    in capitals with stray blanks."""
    top = (cities.where(F.col("name").isNotNull())
           .orderBy(F.desc_nulls_last("population"), F.asc("city_id")).limit(1))
    return top.select(F.concat(F.lit("  "), F.upper("name"), F.lit(" "))).scalar()
