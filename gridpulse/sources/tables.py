"""Typed readers for the Parquet tables of a data folder.

Each table lives in ``<base>/<name>.parquet``.  Readers select columns by
name so that a scan reads only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_cities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cities").select(*schemas.CITY_COLUMNS)


def read_city_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "city_feed").select("file_name", "line_no", "line")


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "meter_messages").select(*schemas.MESSAGE_COLUMNS)


def read_power_windows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "power_windows").select(*schemas.STORED_COLUMNS)


def read_window_marks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "window_marks").select("batch_id", "timewindow", "written_at")


def read_api_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_requests").select(
        "request_id", "received_at", "method", "path", "session_id")
