"""Each job with reference SQL returns the same rows as DuckDB running it."""

import duckdb
import pytest

from gridpulse.plans import analytics, lookups, master, readings, reference_sql as ref, store, streams
from tests.helpers import close, rows_of

TABLES = ["cities", "city_feed", "meter_messages", "power_windows", "window_marks", "api_requests"]

CASES = {
    "decode_readings": (readings.decode_readings, ref.DECODE_READINGS),
    "sliding_power": (readings.sliding_power, ref.SLIDING_POWER),
    "tumbling_power": (readings.tumbling_power, ref.TUMBLING_POWER),
    "message_rejects": (readings.message_rejects, ref.MESSAGE_REJECTS),
    "dedup_messages": (readings.dedup_messages, ref.DEDUP_MESSAGES),
    "enrich_readings": (readings.enrich_readings, ref.ENRICH_READINGS),
    "enriched_windows": (readings.enriched_windows, ref.ENRICHED_WINDOWS),
    "unknown_city_readings": (readings.unknown_city_readings, ref.UNKNOWN_CITY_READINGS),
    "silent_cities": (readings.silent_cities, ref.SILENT_CITIES),
    "outage_gaps": (readings.outage_gaps, ref.OUTAGE_GAPS),
    "late_readings": (readings.late_readings, ref.LATE_READINGS),
    "offset_gaps": (readings.offset_gaps, ref.OFFSET_GAPS),
    "upsert_by_key": (store.upsert_by_key, ref.UPSERT_BY_KEY),
    "expire_rows": (store.expire_rows, ref.EXPIRE_ROWS),
    "batch_window_marker": (store.batch_window_marker, ref.BATCH_WINDOW_MARKER),
    "current_marker": (store.current_marker, ref.CURRENT_MARKER),
    "orphan_windows": (store.orphan_windows, ref.ORPHAN_WINDOWS),
    "most_recent_timestamp": (lookups.most_recent_timestamp, ref.MOST_RECENT_TIMESTAMP),
    "latest_snapshot": (lookups.latest_snapshot, ref.LATEST_SNAPSHOT),
    "snapshot_at": (lookups.snapshot_at, ref.SNAPSHOT_AT),
    "city_history": (lookups.city_history, ref.CITY_HISTORY),
    "recent_history_all": (lookups.recent_history_all, ref.RECENT_HISTORY_ALL),
    "last_known_state": (lookups.last_known_state, ref.LAST_KNOWN_STATE),
    "vanished_cities": (lookups.vanished_cities, ref.VANISHED_CITIES),
    "grid_power_layer": (lookups.grid_power_layer, ref.GRID_POWER_LAYER),
    "normalised_power": (lookups.normalised_power, ref.NORMALISED_POWER),
    "power_share_of_total": (analytics.power_share_of_total, ref.POWER_SHARE_OF_TOTAL),
    "peak_window_per_city": (analytics.peak_window_per_city, ref.PEAK_WINDOW_PER_CITY),
    "city_power_stats": (analytics.city_power_stats, ref.CITY_POWER_STATS),
    "moving_average_power": (analytics.moving_average_power, ref.MOVING_AVERAGE_POWER),
    "power_deltas": (analytics.power_deltas, ref.POWER_DELTAS),
    "top_cities_per_window": (analytics.top_cities_per_window, ref.TOP_CITIES_PER_WINDOW),
    "total_power_per_window": (analytics.total_power_per_window, ref.TOTAL_POWER_PER_WINDOW),
    "anomalous_windows": (analytics.anomalous_windows, ref.ANOMALOUS_WINDOWS),
    "total_weight": (master.total_weight, ref.TOTAL_WEIGHT),
    "cumulative_weight": (master.cumulative_weight, ref.CUMULATIVE_WEIGHT),
    "scan_cities": (master.scan_cities, ref.SCAN_CITIES),
    "validate_readings": (readings.validate_readings, ref.VALIDATE_READINGS),
    "reading_rate": (readings.reading_rate, ref.READING_RATE),
    "approx_top_cities": (readings.approx_top_cities, ref.APPROX_TOP_CITIES),
    "attribute_drift": (readings.attribute_drift, ref.ATTRIBUTE_DRIFT),
    "city_master_quality": (master.city_master_quality, ref.CITY_MASTER_QUALITY),
    "find_city_by_name": (master.find_city_by_name, ref.FIND_CITY_BY_NAME),
    "power_trend": (analytics.power_trend, ref.POWER_TREND),
    "latest_attributes": (store.latest_attributes, ref.LATEST_ATTRIBUTES),
    "write_by_time": (store.write_by_time, ref.WRITE_BY_TIME),
    "write_by_city": (store.write_by_city, ref.WRITE_BY_CITY),
    "compact_series": (store.compact_series, ref.COMPACT_SERIES),
    "write_latest_marker": (store.write_latest_marker, ref.WRITE_LATEST_MARKER),
    "parse_api_requests": (lookups.parse_api_requests, ref.PARSE_API_REQUESTS),
    "stream_sliding_power": (streams.stream_sliding_power, ref.STREAM_SLIDING_POWER),
    "ingest_readings_stream": (streams.ingest_readings_stream, ref.INGEST_READINGS_STREAM),
    "stream_dedup_messages": (streams.stream_dedup_messages, ref.STREAM_DEDUP_MESSAGES),
    "stream_city_state": (streams.stream_city_state, ref.STREAM_CITY_STATE),
    "load_city_feed": (master.load_city_feed, ref.LOAD_CITY_FEED),
    "refresh_cities": (master.refresh_cities, ref.REFRESH_CITIES),
    "map_layer": (lookups.map_layer, ref.MAP_LAYER),
    "write_latency": (store.write_latency, ref.WRITE_LATENCY),
    "late_corrections": (store.late_corrections, ref.LATE_CORRECTIONS),
    "request_mix": (lookups.request_mix, ref.REQUEST_MIX),
    "approx_distinct_cities": (readings.approx_distinct_cities, ref.APPROX_DISTINCT_CITIES),
    "approx_power_quantiles": (analytics.approx_power_quantiles, ref.APPROX_POWER_QUANTILES),
    "forecast_city_power": (analytics.forecast_city_power, ref.FORECAST_CITY_POWER),
    "salvage_readings": (readings.salvage_readings, ref.SALVAGE_READINGS),
    "regional_power": (analytics.regional_power, ref.REGIONAL_POWER),
    "stream_power_alerts": (streams.stream_power_alerts, ref.STREAM_POWER_ALERTS),
    "power_window_job": (streams.power_window_job, ref.POWER_WINDOW_JOB),
}


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    got = rows_of(job(spark, path).collect())
    want = rows_of(duck_rows(path, sql))
    assert close(got, want), f"{name}: {len(got)} rows vs {len(want)}; first diff " + str(
        next(((a, b) for a, b in zip(got, want) if a != b), None))
