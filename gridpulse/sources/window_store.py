"""Writing the window store: a by-time table, a by-city table and the marker.

The by-time table has a folder per hour of window time, so a lookup by time opens only the hours it asks for.  The
by-city table is bucketed by city, so a lookup by city opens only that city's bucket, in which its newest window comes first.

Both tables only grow.  Every write is a load with an id of its own, and the table of loads names the batches that it holds.
Of each batch, the rows of its newest load count.  So writing a batch again replaces all its rows, whatever hours
and cities they had before, and a load that stops half-way is never seen.

The marker is one row, replaced after a batch's rows are written; a replay of an older batch never moves it back.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.timeutil import as_timestamp, floor_div
from gridpulse.operators.store import fuller_summaries
from gridpulse.sources.versions import Versions, exists

#: Buckets that the by-city table spreads its cities over.
BUCKETS = 16
#: Seconds of window time that one task writes.
TASK_SECONDS = 600

ROWS, LOADS = "rows", "loads"


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600).cast("int")


def _city_table(spark: SparkSession, path: str) -> str:
    """The name under which this session knows the by-city table at ``path``."""
    name = f"power_by_city_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STORED_WINDOW.fields)
    # files can only be sorted upwards, so ``age`` falls as the window time rises
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, load BIGINT, age BIGINT) USING parquet "
              f"CLUSTERED BY (city_id) SORTED BY (city_id, age) INTO {BUCKETS} BUCKETS LOCATION '{path}/{ROWS}'")
    return name


def _load(rows: DataFrame, path: str, group: Column, write, batch_id: int | None) -> None:
    """Deal distinct rows to tasks by ``group`` and time, hand them to ``write``, and then list their batches.

    With a ``batch_id``, the rows are that batch, have no copies, and lie in tasks of a fit size already.
    """
    load = F.lit(time.time_ns()).cast("long").alias("load")
    rows = rows.select(*schemas.STORED_COLUMNS)
    if batch_id is not None:
        write(rows.select("*", load))
        rows.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), load).coalesce(1).write.mode("append").parquet(f"{path}/{LOADS}")
        return
    write(rows.withColumns({"_group": group, "_task": F.floor(F.unix_seconds("timewindow") / TASK_SECONDS)})
          .repartition("_group", "_task").dropDuplicates().select(*schemas.STORED_COLUMNS, load))
    rows.select("batch_id").distinct().select("batch_id", load).coalesce(1).write.mode("append").parquet(f"{path}/{LOADS}")


def write_by_time(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Store rows by window time, replacing the batches they belong to.

    Give the ``batch_id`` of rows that are one batch without copies, dealt to tasks by city: they are then written where they lie.
    """
    hour = _hour(F.col("timewindow"))
    _load(rows, path, hour, lambda dealt: dealt.withColumn("hour", hour).sortWithinPartitions("hour", "timewindow", "city_id")
          .write.mode("append").partitionBy("hour").parquet(f"{path}/{ROWS}"), batch_id)


def write_by_city(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Store rows by city, newest window first, replacing their batches; ``batch_id`` as for ``write_by_time``."""
    _load(rows, path, F.pmod(F.hash("city_id"), F.lit(BUCKETS)),
          lambda dealt: dealt.withColumn("age", -F.unix_micros("timewindow")).write.insertInto(_city_table(rows.sparkSession, path)), batch_id)


def _current(rows: DataFrame, path: str) -> DataFrame:
    """The rows of each batch's newest load."""
    loads = rows.sparkSession.read.schema("batch_id long, load long").parquet(f"{path}/{LOADS}")
    newest = loads.groupBy("batch_id").agg(F.max("load").alias("load"))
    return rows.join(newest, ["batch_id", "load"], "left_semi").select(*schemas.STORED_COLUMNS)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in schemas.STORED_WINDOW.fields]
    return spark.read.schema(", ".join([*columns, "load long"])).parquet(f"{path}/{ROWS}")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """A by-time or by-city table read back with the stored columns; empty before the first write."""
    return _current(_stored(spark, path), path) if exists(spark, f"{path}/{LOADS}") else spark.createDataFrame([], schemas.STORED_WINDOW)


def read_times(spark: SparkSession, path: str, first, last) -> DataFrame:
    """Rows of a by-time table with ``first <= timewindow <= last``; other hours aren't opened."""
    low, high = as_timestamp(first), as_timestamp(last)
    asked = F.col("hour").between(_hour(low), _hour(high)) & F.col("timewindow").between(low, high)
    return _current(_stored(spark, path).where(asked), path)


def read_city(spark: SparkSession, path: str, city_id: int) -> DataFrame:
    """Rows of one city in a by-city table; other buckets aren't opened."""
    name = _city_table(spark, path)
    spark.catalog.refreshTable(name)  # other sessions may have written since
    return _current(spark.table(name).where(F.col("city_id") == F.lit(city_id).cast("long")), path)


MARKER = "timewindow timestamp, marked long, written_at timestamp"


def read_marker(spark: SparkSession, path: str) -> DataFrame:
    """The marker (timewindow, batch_id, written_at); empty when never written."""
    return Versions(spark, path, MARKER).current().select("timewindow", F.col("marked").alias("batch_id"), "written_at")


def write_marker(spark: SparkSession, path: str, timewindow, batch_id: int, written_at) -> bool:
    """Replace the marker with (timewindow, batch_id, written_at) unless it
    already holds this or a later batch.  Returns whether it was written.

    The old row stays in its place until the new one is complete.
    """
    current = read_marker(spark, path).agg(F.max("batch_id")).first()[0]
    if current is not None and current >= batch_id:
        return False
    table = Versions(spark, path, MARKER)
    table.before(batch_id, [0])
    table.write(spark.createDataFrame([(timewindow, batch_id, written_at, 0)], f"{MARKER}, block long"), batch_id)
    return True


def read_marked_window(spark: SparkSession, by_time: str, marker: str) -> DataFrame:
    """Rows of the window that the marker names; of the by-time table, only that window's hour is opened."""
    marked = read_marker(spark, marker)
    asked = (F.col("hour") == marked.select(_hour(F.col("timewindow"))).scalar()) & (F.col("timewindow") == marked.select("timewindow").scalar())
    return _current(_stored(spark, by_time).where(asked), by_time)


ARCHIVE = "city_id long, minute timestamp, windows long, min_power double, mean_power double, max_power double"


def archive_summaries(spark: SparkSession, path: str, summaries: DataFrame, run: int) -> None:
    """Merge summaries of minutes into a lasting archive; only the days that they lie in are rewritten.

    ``run`` has to rise from one call to the next.
    """
    day = floor_div(F.unix_micros("minute"), 86_400_000_000)
    new = summaries.withColumn("block", day).persist()
    try:
        table = Versions(spark, path, ARCHIVE)
        days = [r.block for r in new.select("block").distinct().collect()]
        merged = fuller_summaries(table.before(run, days).drop("block"), new.drop("block"))
        if days:
            table.write(merged.withColumn("block", day), run)
    finally:
        new.unpersist()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return Versions(spark, path, ARCHIVE).current().drop("block")
