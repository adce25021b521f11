"""The dashboard service's lookups and documents, run on the stored tables.

``as_of`` defaults to the newest write in the store, the moment at which
every stored write has happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.config import new_run_dir, use_utc
from gridpulse.operators import analytics, documents, lookups, requests, serving, store
from gridpulse.plans.defaults import busiest_city, newest_window_ms
from gridpulse.sources.tables import read_api_requests, read_cities, read_power_windows, read_window_marks


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_power_windows(spark, base), read_window_marks(spark, base)


def snapshot_at(spark: SparkSession, base: str) -> DataFrame:
    writes, _ = _tables(spark, base)
    return lookups.snapshot_at(writes, newest_window_ms(writes))


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return lookups.latest_snapshot(*_tables(spark, base))


def most_recent_timestamp(spark: SparkSession, base: str) -> DataFrame:
    writes, marks = _tables(spark, base)
    return lookups.most_recent_timestamp(marks, store.latest_write(writes, marks))


def city_history(spark: SparkSession, base: str) -> DataFrame:
    writes, _ = _tables(spark, base)
    return lookups.city_history(writes, busiest_city(writes), 60)


def recent_history_all(spark: SparkSession, base: str) -> DataFrame:
    writes, _ = _tables(spark, base)
    return lookups.recent_history_all(writes, 60)


def last_known_state(spark: SparkSession, base: str) -> DataFrame:
    return lookups.last_known_state(*_tables(spark, base))


def vanished_cities(spark: SparkSession, base: str) -> DataFrame:
    return lookups.vanished_cities(*_tables(spark, base))


def city_detail(spark: SparkSession, base: str) -> DataFrame:
    writes, marks = _tables(spark, base)
    return lookups.city_detail(writes, marks, busiest_city(writes), 60)


def snapshot_document(spark: SparkSession, base: str) -> DataFrame:
    writes, _ = _tables(spark, base)
    return documents.snapshot_document(writes, newest_window_ms(writes))


def history_document(spark: SparkSession, base: str) -> DataFrame:
    writes, _ = _tables(spark, base)
    return documents.history_document(writes, busiest_city(writes), 60)


def export_snapshot_documents(spark: SparkSession, base: str) -> DataFrame:
    """Writes one JSON snapshot document per live window and reads them back."""
    writes, _ = _tables(spark, base)
    out = new_run_dir(spark, "snapshot_documents")
    docs = documents.snapshot_documents(store.expire_rows(writes))
    docs.select("document").write.text(out)
    back = spark.read.text(out)
    return back.selectExpr("CAST(get_json_object(value, '$.timestamp') AS BIGINT) AS timestamp",
                           "value AS document")


def export_history_documents(spark: SparkSession, base: str) -> DataFrame:
    """Writes one JSON city document per city with live rows and reads them back."""
    writes, _ = _tables(spark, base)
    as_of = store.latest_write(writes)
    out = new_run_dir(spark, "history_documents")
    docs = documents.history_documents(store.expire_rows(writes, as_of), writes, 60, as_of)
    docs.select("document").write.text(out)
    back = spark.read.text(out)
    return back.selectExpr("CAST(get_json_object(value, '$.city.cityId') AS BIGINT) AS city_id",
                           "value AS document")


def map_layer(spark: SparkSession, base: str) -> DataFrame:
    return documents.map_layer(lookups.latest_snapshot(*_tables(spark, base)))


def grid_power_layer(spark: SparkSession, base: str) -> DataFrame:
    return analytics.grid_power_layer(lookups.latest_snapshot(*_tables(spark, base)))


def normalised_power(spark: SparkSession, base: str) -> DataFrame:
    snap = lookups.latest_snapshot(*_tables(spark, base))
    return analytics.normalised_power(snap, read_cities(spark, base))


def parse_api_requests(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return requests.parse_api_requests(read_api_requests(spark, base))


def serve_api_requests(spark: SparkSession, base: str) -> DataFrame:
    """Answers every logged request with the document returned at its arrival."""
    writes, marks = _tables(spark, base)
    parsed = requests.parse_api_requests(read_api_requests(spark, base))
    return serving.serve_requests(parsed, writes, marks)


def request_mix(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return requests.request_mix(requests.parse_api_requests(read_api_requests(spark, base)))
