"""Streaming jobs run over the message table as a stream of files.

Each job reads ``<base>/meter_messages.parquet``, a file or a folder of files, through the file
stream source, runs until the input is drained (closing every window the final
watermark allows), and returns the table it wrote, read back.  Tables and
checkpoints go to a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.config import new_run_dir, use_utc
from gridpulse.sources.messages import newest_reading_ms
from gridpulse.sources.tables import read_cities, read_messages, table_path
from gridpulse.streaming import alerts, ingest, state, windows
from gridpulse.streaming.sources import message_stream


def _messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return message_stream(spark, table_path(base, "meter_messages"), parallelism=1)  # every job deals the messages by identity anyway


def _drain(query) -> None:
    """Processes all available input, then stops the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def stream_sliding_power(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_sliding_power")
    _drain(windows.run_sliding_power(spark, _messages(spark, base), run))
    return windows.read_sums(spark, run)


def power_window_job(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "power_window_job")
    _drain(windows.run_power_window_job(spark, _messages(spark, base), read_cities(spark, base), run))
    by_time, _, _ = windows.power_window_tables(spark, run)
    return by_time


def stream_window_heartbeat(spark: SparkSession, base: str) -> DataFrame:
    """Runs the continuous job with a clock that goes on, second by second, when the messages end.

    The clock starts at the newest reading and runs until it has closed all windows.
    """
    messages = _messages(spark, base)
    newest = newest_reading_ms(read_messages(spark, base))
    run = new_run_dir(spark, "stream_window_heartbeat")
    query = windows.run_power_window_job(spark, messages, read_cities(spark, base), run,
                                         clock=windows.replayed_clock(spark, newest or 0))
    try:
        while query.isActive and (not query.lastProgress or query.lastProgress["batchId"] < 16):
            query.awaitTermination(1)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    by_time, _, _ = windows.power_window_tables(spark, run)
    return by_time.select(*schemas.WINDOW_ROW)


def ingest_readings_stream(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "ingest_readings")
    _drain(ingest.run_ingest(spark, _messages(spark, base), run))
    return ingest.read_readings_table(spark, run)


def stream_dedup_messages(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_dedup_messages")
    _drain(ingest.run_dedup(spark, _messages(spark, base), run))
    return spark.read.schema(schemas.MESSAGE).parquet(f"{run}/messages").select(*schemas.MESSAGE_COLUMNS)


def stream_city_state(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_city_state")
    _drain(windows.run_power_window_job(spark, _messages(spark, base), read_cities(spark, base), f"{run}/job"))
    _drain(state.run_city_state(spark, f"{run}/job/power_by_time", f"{run}/state"))
    current = spark.read.parquet(f"{run}/state/state")
    return state.with_visibility(current).select("city_id", "timewindow", "power", F.col("visible"))


def stream_power_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Raises an alert when a city draws far more power than usual and clears it when that is over."""
    run = new_run_dir(spark, "stream_power_alerts")
    _drain(alerts.run_power_alerts(spark, _messages(spark, base), run))
    return alerts.read_alerts(spark, run)
