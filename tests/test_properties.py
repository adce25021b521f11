"""Laws checked on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.operators import store, windows
from gridpulse.sources import messages as msg

BASE = dt.datetime(2026, 11, 4, 6, 0, 0)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

readings_strategy = st.lists(
    st.tuples(st.integers(0, 120_000), st.integers(1, 4), st.integers(0, 10_000)), min_size=1, max_size=40)


@SETTINGS
@given(rows=readings_strategy, steps=st.sampled_from([1, 3, 15]))
def test_window_sums_total_steps_times_input(spark, rows, steps):
    data = [(BASE + dt.timedelta(milliseconds=ms), city, v / 100) for ms, city, v in rows]
    df = spark.createDataFrame(data, "ts timestamp, city_id long, value double")
    out = windows.sliding_power(df, f"{steps} seconds", "1 second")
    total = out.agg(F.coalesce(F.sum("power"), F.lit(0.0))).first()[0]
    assert abs(total - steps * sum(v / 100 for _, _, v in rows)) < 1e-6
    per_reading = windows.tumbling_power(df, "1 second").agg(F.sum("readings")).first()[0]
    assert per_reading == len(rows)


writes_strategy = st.lists(
    st.tuples(st.integers(0, 5), st.integers(1, 3), st.integers(0, 50), st.integers(1, 4), st.integers(0, 999)),
    min_size=1, max_size=30)


@SETTINGS
@given(rows=writes_strategy)
def test_upsert_is_idempotent_and_keeps_keys(spark, rows):
    data = [(BASE + dt.timedelta(seconds=t), city, 1.0, 2.0, "n", 3.0, 4, float(p),
             BASE + dt.timedelta(seconds=t + w), b) for t, city, w, b, p in rows]
    writes = spark.createDataFrame(data, schemas.STORED_WINDOW)
    once = store.upsert_by_key(writes)
    twice = store.upsert_by_key(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == writes.select("timewindow", "city_id").distinct().count()


payload_values = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 10**12), st.floats(-1e3, 1e3, allow_nan=False),
                               st.one_of(st.none(), st.text(max_size=12)), payload_values,
                               st.one_of(st.none(), st.integers(-2**31, 2**31 - 1))),
                     min_size=1, max_size=20))
def test_encoding_round_trips(spark, rows):
    data = [("t", 0, i, BASE, cid, val, name, None if lat is None else float(lat),
             None, pop, None) for i, (cid, val, name, lat, pop) in enumerate(rows)]
    readings = spark.createDataFrame(data, schemas.READING)
    encoded = msg.encode_readings(readings)
    back = msg.decode_readings(encoded.selectExpr(
        "CAST(NULL AS BINARY) AS key", "payload AS value", "topic", "partition", "offset",
        "TIMESTAMP'2026-11-04 06:00:00' AS timestamp", "0 AS timestampType"))
    cols = ["offset", "city_id", "value", "name", "lat", "lon", "population", "area"]
    assert sorted(readings.select(cols).collect()) == sorted(back.select(cols).collect())
