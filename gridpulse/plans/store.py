"""Jobs on the window store: resolving writes, writing layouts, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.config import new_run_dir, use_utc
from gridpulse.functions.timeutil import as_timestamp, before
from gridpulse.operators import store
from gridpulse.sources import messages as msg
from gridpulse.sources import window_store
from gridpulse.sources.tables import read_cities, read_messages, read_power_windows, read_window_marks


def _writes(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_power_windows(spark, base)


def upsert_by_key(spark: SparkSession, base: str) -> DataFrame:
    return store.upsert_by_key(_writes(spark, base))


def expire_rows(spark: SparkSession, base: str) -> DataFrame:
    return store.expire_rows(_writes(spark, base))


def latest_attributes(spark: SparkSession, base: str) -> DataFrame:
    return store.latest_attributes(_writes(spark, base))


def current_marker(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return store.current_marker(read_window_marks(spark, base))


def batch_window_marker(spark: SparkSession, base: str) -> DataFrame:
    return store.batch_window_marker(_writes(spark, base))


def orphan_windows(spark: SparkSession, base: str) -> DataFrame:
    return store.orphan_windows(_writes(spark, base), read_window_marks(spark, base))


def write_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Writes every stored batch to a by-time table and reads the table back."""
    path = new_run_dir(spark, "power_by_time")
    window_store.write_by_time(_writes(spark, base), path)
    return window_store.read_store(spark, path)


def write_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Writes every stored batch to a by-city table and reads the table back."""
    path = new_run_dir(spark, "power_by_city")
    window_store.write_by_city(_writes(spark, base), path)
    return window_store.read_store(spark, path)


def write_latest_marker(spark: SparkSession, base: str) -> DataFrame:
    """Moves a marker table through the batches' window times and reads it back.

    Replacing the marker batch after batch in ascending order leaves the
    value of the greatest batch; that final replacement is the one written.
    """
    path = new_run_dir(spark, "lastwindow")
    marks = store.batch_window_marker(_writes(spark, base))
    last = marks.orderBy(F.desc("batch_id")).limit(1).first()
    if last is not None:
        stamp = spark.range(1).select(F.current_timestamp()).first()[0]
        window_store.write_marker(spark, path, last["timewindow"], last["batch_id"], stamp)
    return window_store.read_marker(spark, path).select("timewindow", "batch_id")


def compact_series(spark: SparkSession, base: str) -> DataFrame:
    """Rewrites the live rows into a new by-time table and reads it back."""
    path = new_run_dir(spark, "compacted_power_by_time")
    window_store.write_by_time(store.expire_rows(_writes(spark, base)), path)
    return window_store.read_store(spark, path).select(*schemas.STORED_COLUMNS)


def backfill_store(spark: SparkSession, base: str, store_path: str, first=None, last=None) -> DataFrame:
    """Recomputes the windows ``first <= timewindow <= last`` from the messages of ``base``
    (by default all) and appends what has changed to the by-time table at ``store_path``.
    Returns the current row of every recomputed key."""
    use_utc(spark)
    messages, asked = read_messages(spark, base), F.lit(True)
    if first is not None:
        messages = messages.where(F.col("timestamp") >= before(as_timestamp(first), "15 seconds"))
        asked = asked & (F.col("timewindow") >= as_timestamp(first))
    if last is not None:
        messages = messages.where(F.col("timestamp") < as_timestamp(last))
        asked = asked & (F.col("timewindow") <= as_timestamp(last))
    stored, path = window_store.read_store(spark, store_path), new_run_dir(spark, "recomputed_windows")
    readings = msg.stored_readings(messages, new_run_dir(spark, "decoded_readings"))
    store.backfill_rows(readings, read_cities(spark, base), stored).where(asked).write.parquet(path)
    current, new = spark.read.parquet(path), F.col("batch_id").isNull()
    if current.where(new).isEmpty():
        return current
    # the new rows share stamps above all stored ones, so they win the upsert
    moment, batch = stored.agg(F.unix_micros(F.max("written_at")) + 1000, F.max("batch_id") + 1).first()
    if moment is None:
        moment = current.agg(F.unix_micros(F.max("timewindow"))).first()[0]
    stamps = {"written_at": F.coalesce("written_at", F.timestamp_micros(F.lit(moment))),
              "batch_id": F.coalesce("batch_id", F.lit(batch or 0).cast("long"))}
    window_store.write_by_time(current.where(new).withColumns(stamps), store_path, batch or 0)
    return current.withColumns(stamps)


def backfill_windows(spark: SparkSession, base: str) -> DataFrame:
    """Backfills all windows of the messages into a copy of the stored window table."""
    path = new_run_dir(spark, "backfilled_power_by_time")
    window_store.write_by_time(_writes(spark, base), path)
    return backfill_store(spark, base, path)


def reconcile_windows(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """Compares the stored window table, or the by-time table at ``store_path``, with sums of the raw messages."""
    writes = window_store.read_store(spark, store_path) if store_path else _writes(spark, base)
    use_utc(spark)
    readings = msg.stored_readings(read_messages(spark, base), new_run_dir(spark, "decoded_readings"))
    return store.reconcile_windows(readings, read_cities(spark, base), writes)


def archive_windows(spark: SparkSession, base: str) -> DataFrame:
    """Archives the stored windows by minute and reads the archive back."""
    path = new_run_dir(spark, "archived_minutes")
    window_store.archive_summaries(spark, path, store.minute_summaries(_writes(spark, base)), 0)
    return window_store.read_archive(spark, path)


def city_attribute_history(spark: SparkSession, base: str) -> DataFrame:
    return store.city_attribute_history(_writes(spark, base))


def write_latency(spark: SparkSession, base: str) -> DataFrame:
    return store.write_latency(_writes(spark, base))


def late_corrections(spark: SparkSession, base: str) -> DataFrame:
    return store.late_corrections(_writes(spark, base))
