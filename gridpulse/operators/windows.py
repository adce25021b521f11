"""Sliding and tumbling sums of readings per city.

A window labelled T (a whole multiple of the slide since the epoch) holds
the readings with ``T - size <= ts < T``.  Sums run in two steps: first per
city and slide, combined map-side, so a hot city or a dense second never lands
whole in one task.  The slide sums, at most one per city and slide, then
go to the task of their city, and only there is each fanned out to the ``size / slide``
windows that contain it.  So slide sums are shuffled, not windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.timeutil import floor_div, to_micros


#: Slide sums whose windows one task makes, about.
TASK_SLIDES = 100_000


def window_steps(size, slide) -> tuple[int, int, int]:
    size_us, slide_us = to_micros(size), to_micros(slide)
    if slide_us <= 0 or size_us <= 0 or size_us % slide_us:
        raise ValueError("the window size must be a positive multiple of the slide")
    return size_us, slide_us, size_us // slide_us


def window_sums(sums: DataFrame, key: str, steps: int, tasks: int | None = None) -> DataFrame:
    """Sums of ``steps`` slides, (key, end_slot, power), from one row per key and slide, (key, slot, v).

    The result lies in ``tasks`` tasks by ``key``.  Their number is fixed, because a task makes many more rows than it reads.
    """
    tasks = tasks or int(sums.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = F.sequence(F.col("slot") + 1, F.col("slot") + steps)
    return (sums.repartition(tasks, key).select(key, "v", F.explode(ends).alias("end_slot"))
            .groupBy(key, "end_slot").agg(F.sum("v").alias("power")))


def sliding_power(readings: DataFrame, size="15 seconds", slide="1 second",
                  key: str = "city_id", ts: str = "ts", value: str = "value") -> DataFrame:
    """Sum of ``value`` per key and sliding window: (timewindow, key, power).

    Windows without a reading give no row.
    """
    _, slide_us, steps = window_steps(size, slide)
    per_slide = (readings
                 .select(F.col(key).alias(key),
                         floor_div(F.unix_micros(F.col(ts)), slide_us).alias("slot"),
                         F.col(value).alias("v"))
                 .groupBy(key, "slot").agg(F.sum("v").alias("v")))
    return window_sums(per_slide, key, steps).select(
        F.timestamp_micros(F.col("end_slot") * F.lit(slide_us)).alias("timewindow"), F.col(key), "power")


def windows_beside(readings: DataFrame, stored: DataFrame, size="15 seconds", slide="1 second") -> DataFrame:
    """Sliding sums of the readings beside the ``stored`` rows of the same windows: (timewindow, city_id, summed, other stored columns).

    ``stored`` has one row per window and city, with numbers, times or booleans only; a side without a row gives nulls.  Its rows
    go to the task of their city together with the slide sums.  So both sides meet there, and no window is shuffled.
    The number of tasks follows the input, so the windows of each fit in memory.
    """
    _, slide_us, steps = window_steps(size, slide)
    others = [c for c in stored.columns if c not in schemas.WINDOW_KEY]
    slot, time = F.col("slot"), F.unix_micros("timewindow")
    slides = (readings.groupBy("city_id", floor_div(F.unix_micros("ts"), slide_us).alias("slot")).agg(F.sum("value").alias("v"))
              .select("city_id", ((slot + 1) * slide_us).alias("first"), ((slot + steps) * slide_us).alias("last"), "v"))
    both = slides.unionByName(stored.select("city_id", time.alias("first"), time.alias("last"), *others), allowMissingColumns=True)
    tasks = max(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                (readings.count() + stored.count() // steps) // TASK_SLIDES)
    return (both.repartition(tasks, "city_id").select("city_id", "v", *others, F.explode(F.sequence("first", "last", F.lit(slide_us))).alias("end"))
            .groupBy("city_id", "end").agg(F.sum("v").alias("summed"), *[F.max(c).alias(c) for c in others])
            .select(F.timestamp_micros("end").alias("timewindow"), "city_id", "summed", *others))


def tumbling_power(readings: DataFrame, size="60 seconds", key: str = "city_id",
                   ts: str = "ts", value: str = "value") -> DataFrame:
    """Sum and count per key and non-overlapping interval labelled by its end."""
    size_us = to_micros(size)
    slot = floor_div(F.unix_micros(F.col(ts)), size_us) + 1
    return (readings.groupBy(slot.alias("end_slot"), F.col(key))
            .agg(F.sum(value).alias("power"), F.count(F.lit(1)).alias("readings"))
            .select(F.timestamp_micros(F.col("end_slot") * F.lit(size_us)).alias("timewindow"),
                    key, "power", "readings"))


def attach_attributes(rows: DataFrame, cities: DataFrame, key: str = "city_id") -> DataFrame:
    """Inner-join rows to the master data on the city key.

    The master data is a dimension: it does not grow with the readings
    (tens of thousands of rows), so the planner may broadcast it when its
    size is under the broadcast threshold and shuffle-join otherwise.
    """
    attrs = cities.select(F.col("city_id").alias(key), *schemas.ATTRIBUTES)
    return rows.drop(*[a for a in schemas.ATTRIBUTES if a in rows.columns]).join(attrs, key, "inner")


def enrich_readings(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Each reading with its city's attributes as the master data holds them."""
    return attach_attributes(readings, cities).select(*schemas.READING_COLUMNS)


def enriched_windows(readings: DataFrame, cities: DataFrame, size="15 seconds",
                     slide="1 second") -> DataFrame:
    """Sliding sums flattened into the stored eight-column window row."""
    sums = sliding_power(readings, size, slide)
    return attach_attributes(sums, cities).select(*schemas.WINDOW_ROW)
