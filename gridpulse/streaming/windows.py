"""Continuous sliding-window sums and the continuous store-writing job.

A window is emitted once its end is at or below the watermark, the newest reading time
minus a delay.  Between micro-batches the job keeps one sum per city and slide, and only for slides that an open
window covers.  A late reading adds to the sum of its slide.  So it still counts in the open
windows and no longer in those already emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.timeutil import floor_div, to_micros
from gridpulse.operators.windows import TASK_SLIDES, attach_attributes, window_steps, window_sums
from gridpulse.sources import window_store
from gridpulse.streaming.ingest import classified, with_trigger, write_rejects
from gridpulse.streaming.seen import SeenOffsets, one_of_each
from gridpulse.sources.versions import Versions

OPEN = "city_id long, slot long, value double, newest long"


class ClosedWindows:
    """The windows that a micro-batch closes, made from the slide sums whenever they are asked for.

    They are many times as many as the slide sums, so they are neither kept nor shuffled.
    """

    def __init__(self, sums: DataFrame, steps: int, slide: int, after: int | None, until: int | None):
        self.slide, self.steps, self.until = slide, steps, until
        self.closing = lambda end: F.lit(False) if until is None else (end <= until) & (F.lit(True) if after is None else end > after)
        self.sums = sums.where(self.closing(F.least(F.col("slot") + steps, F.lit(until).cast("long"))) & (F.col("slot") < F.lit(until).cast("long")))

    def rows(self, multiple: int = 1) -> DataFrame:
        """(timewindow, city_id, power), dealt by city to a multiple of ``multiple`` tasks."""
        tasks = multiple * -(-max(1, self.sums.count()) // (TASK_SLIDES * multiple))
        return window_sums(self.sums.withColumnRenamed("value", "v"), "city_id", self.steps, tasks) \
            .where(self.closing(F.col("end_slot"))) \
            .select(F.timestamp_micros(F.col("end_slot") * self.slide).alias("timewindow"), "city_id", "power")

    def newest(self, cities: DataFrame):
        """The greatest window time of any of the ``cities``."""
        end = F.max(F.least(F.col("slot") + self.steps, F.lit(self.until).cast("long")))
        return self.sums.join(cities.select("city_id"), "city_id", "left_semi").agg(F.timestamp_micros(end * self.slide)).first()[0] \
            if self.until is not None else None


class OpenWindows:
    """Sums per city and slide that windows still need, carried from one micro-batch to the next."""

    def __init__(self, spark: SparkSession, path: str, size="15 seconds", slide="1 second", delay="0 seconds"):
        _, self.slide, self.steps = window_steps(size, slide)
        self.delay = to_micros(delay)
        self.sums: DataFrame | None = None
        self.versions = Versions(spark, path, OPEN)

    def close(self, readings: DataFrame, times: DataFrame, batch_id: int) -> tuple[ClosedWindows, DataFrame]:
        """Adds the ``readings`` of a micro-batch and moves the watermark to the greatest ``ts`` in ``times``.

        Returns the windows that this closes, and what ``keep`` has to store; call ``release`` when both are done with.
        """
        carried = self.versions.before(batch_id, [0])
        before = carried.agg(F.max("newest")).first()[0]
        newest = max((t for t in (before, times.agg(F.max(F.unix_micros("ts"))).first()[0]) if t is not None), default=None)
        sums = (carried.where(F.col("slot").isNotNull()).select("city_id", "slot", "value")
                .unionByName(readings.select("city_id", floor_div(F.unix_micros("ts"), self.slide).alias("slot"), "value"))
                .groupBy("city_id", "slot").agg(F.sum("value").alias("value"))).persist()
        self.sums = sums
        last = lambda time: None if time is None else (time - self.delay) // self.slide
        windows = ClosedWindows(sums, self.steps, self.slide, last(before), last(newest))
        needed = sums.where(F.lit(True) if newest is None else F.col("slot") + self.steps > last(newest)) \
            .withColumn("newest", F.lit(newest).cast("long"))
        watermark = carried.sparkSession.range(1).select(F.lit(newest).cast("long").alias("newest"))
        return windows, needed.unionByName(watermark, allowMissingColumns=True).withColumn("block", F.lit(0).cast("long"))

    def keep(self, state: DataFrame, batch_id: int) -> None:
        """Stores what the next micro-batch needs; call this when the closed windows are written."""
        self.versions.write(state, batch_id)

    def release(self) -> None:
        if self.sums is not None:
            self.sums.unpersist()


def live_clock(spark: SparkSession) -> DataFrame:
    """The current time, once a second.

    It overtakes messages that arrive late or are old, so it suits live feeds only.
    """
    return spark.readStream.format("rate").option("rowsPerSecond", "1").load().select(F.col("timestamp").alias("ts"))


def replayed_clock(spark: SparkSession, start_ms: int, step_ms: int = 1000) -> DataFrame:
    """A time for each micro-batch, from ``start_ms`` on; a repeated micro-batch gets the same time again."""
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", "1").option("numPartitions", "1")
            .option("startTimestamp", str(start_ms)).option("advanceMillisPerBatch", str(step_ms)).load()
            .select(F.col("timestamp").alias("ts")))


def newest_reading(spark: SparkSession, root: str) -> Column:
    """The greatest reading time that the job under ``root`` has handled, as a scalar."""
    return Versions(spark, f"{root}/open", OPEN).current().agg(F.timestamp_micros(F.max("newest"))).scalar()


def run_windows(spark: SparkSession, messages: DataFrame, root: str, write, size="15 seconds", slide="1 second", delay="0 seconds",
                trigger: str | None = None, clock: DataFrame | None = None):
    """Starts a query that hands each micro-batch's ``ClosedWindows`` to ``write(windows, batch_id)`` and quarantines undecodable messages.

    A micro-batch that was stopped runs again with the same windows, so ``write`` has to replace what it wrote for that batch.
    """
    seen = SeenOffsets(spark, f"{root}/seen")
    windows = OpenWindows(spark, f"{root}/open", size, slide, delay)
    stream = messages
    if clock is not None:  # a heartbeat has no topic, and its time for an offset, so that no two are taken for copies
        beats = clock.select(F.col("ts").alias("timestamp"), F.unix_micros("ts").alias("offset"))
        stream = stream.unionByName(beats, allowMissingColumns=True)
    decode = lambda rows: classified(rows).select(*schemas.MESSAGE_ID, "ts", "city_id", "value", "reason", "raw")

    def handle(batch: DataFrame, batch_id: int) -> None:
        distinct = one_of_each(batch, decode).persist()
        try:
            rows = seen.unseen(distinct, batch_id, copies=False)
            arrived = rows.where(F.col("topic").isNotNull())
            readings = arrived.where(F.col("reason").isNull())
            times = rows.where(F.col("topic").isNull() | F.col("reason").isNull()).select("ts")
            closed, state = windows.close(readings, times, batch_id)
            write_rejects(arrived, batch_id, f"{root}/quarantine")
            write(closed, batch_id)
            windows.keep(state, batch_id)
            seen.add(arrived, batch_id)
        finally:
            windows.release()
            distinct.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
    return with_trigger(writer, trigger).start()


def run_sliding_power(spark: SparkSession, messages: DataFrame, root: str, size="15 seconds", slide="1 second",
                      delay="0 seconds", trigger: str | None = None):
    """Starts a query that appends every closed window once to ``root/sums``."""
    def write(closed: ClosedWindows, batch_id: int) -> None:
        (closed.rows().withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/sums"))

    return run_windows(spark, messages, root, write, size, slide, delay, trigger)


def read_sums(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("timewindow timestamp, city_id long, power double").parquet(f"{root}/sums") \
        .select("timewindow", "city_id", "power")


class WindowStoreWriter:
    """The per-batch writes of the continuous job, in their required order.

    A batch's newly closed rows are enriched with the master attributes,
    stamped, and written first to the by-time table, then to the by-city
    table; last, if the batch closed any window, the marker moves to its
    newest window.  ``written_at`` is the batch's newest window time and
    ``batch_id`` the micro-batch id, so running a batch again replaces its
    rows by the same ones and leaves the marker alone.
    """

    def __init__(self, cities: DataFrame, by_time: str, by_city: str, marker: str):
        self.cities = cities
        self.by_time = by_time
        self.by_city = by_city
        self.marker = marker

    def __call__(self, closed: ClosedWindows | DataFrame, batch_id: int) -> None:
        made = isinstance(closed, ClosedWindows)
        newest = closed.newest(self.cities) if made else attach_attributes(closed, self.cities).agg(F.max("timewindow")).first()[0]
        if newest is None:
            return
        stamped = lambda rows: attach_attributes(rows, self.cities).select(
            *schemas.WINDOW_ROW, F.lit(newest).cast("timestamp").alias("written_at"), F.lit(batch_id).cast("long").alias("batch_id"))
        dealt = batch_id if made else None
        window_store.write_by_time(stamped(closed.rows() if made else closed), self.by_time, dealt)
        window_store.write_by_city(stamped(closed.rows(window_store.BUCKETS) if made else closed), self.by_city, dealt)
        window_store.write_marker(self.cities.sparkSession, self.marker, newest, batch_id, newest)


def run_power_window_job(spark: SparkSession, messages: DataFrame, cities: DataFrame, root: str,
                         size="15 seconds", slide="1 second", delay="0 seconds",
                         trigger: str | None = None, clock: DataFrame | None = None):
    """Starts the continuous job; its tables, its state and its checkpoint live under ``root``.

    ``clock`` is a stream with a column ``ts`` that moves the watermark as readings do, so that windows close
    while no reading arrives: ``live_clock`` for a live feed, ``replayed_clock`` for stored messages.
    """
    write = WindowStoreWriter(cities, f"{root}/power_by_time", f"{root}/power_by_city", f"{root}/lastwindow")
    return run_windows(spark, messages, root, write, size, slide, delay, trigger, clock)


def power_window_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The by-time table, the by-city table and the marker written under ``root``."""
    return (window_store.read_store(spark, f"{root}/power_by_time"),
            window_store.read_store(spark, f"{root}/power_by_city"),
            window_store.read_marker(spark, f"{root}/lastwindow"))
