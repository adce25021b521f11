"""Window sums on small hand-built readings: edges, gaps and laws."""

import datetime as dt

from pyspark.sql import functions as F

from gridpulse.operators import windows

BASE = dt.datetime(2026, 11, 4, 6, 0, 0)


def readings(spark, rows):
    data = [(BASE + dt.timedelta(milliseconds=ms), city, float(v)) for ms, city, v in rows]
    return spark.createDataFrame(data, "ts timestamp, city_id long, value double")


def as_ms(t):
    return int((t - BASE).total_seconds() * 1000)


def test_sliding_edges_and_gaps(spark):
    r = readings(spark, [(0, 1, 10.0), (500, 1, 2.5), (1000, 2, 4.0), (14999, 1, 1.0),
                         (15000, 1, 8.0), (40000, 2, 0.5)])
    got = {(row.city_id, as_ms(row.timewindow)): row.power
           for row in windows.sliding_power(r, "15 seconds", "1 second").collect()}
    want = {}
    for s in range(1000, 15000, 1000):
        want[(1, s)] = 12.5
    want[(1, 15000)] = 13.5
    for s in range(16000, 30000, 1000):
        want[(1, s)] = 9.0
    want[(1, 30000)] = 8.0
    for s in range(2000, 17000, 1000):
        want[(2, s)] = 4.0
    for s in range(41000, 56000, 1000):
        want[(2, s)] = 0.5
    assert len(got) == 60
    assert got == want


def test_sliding_total_is_steps_times_input(spark):
    rows = [(i * 733 % 90000, i % 3, (i * 7) % 11 + 0.25) for i in range(200)]
    r = readings(spark, rows)
    total = sum(v for _, _, v in rows)
    out = windows.sliding_power(r, "15 seconds", "1 second").agg(F.sum("power")).first()[0]
    assert abs(out - 15 * total) < 1e-6


def test_tumbling_counts_each_reading_once(spark):
    rows = [(i * 997 % 300000, i % 4, 1.5) for i in range(120)]
    out = windows.tumbling_power(readings(spark, rows), "60 seconds").collect()
    assert sum(r.readings for r in out) == 120
    assert abs(sum(r.power for r in out) - 180.0) < 1e-9
    assert all(as_ms(r.timewindow) % 60000 == 0 for r in out)


def test_size_must_be_multiple_of_slide(spark):
    import pytest
    with pytest.raises(ValueError):
        windows.sliding_power(readings(spark, [(0, 1, 1.0)]), "15 seconds", "4 seconds")


def test_distinct_cities_sketch_is_close(spark):
    from gridpulse.operators import quality
    rows = [(i * 331 % 60000, i % 97, 1.0) for i in range(3000)]
    r = readings(spark, rows)
    exact = {x.minute: x.cities for x in quality.approx_distinct_cities(r).collect()}
    sketch = {x.minute: x.cities for x in quality.approx_distinct_cities(r, "sketch").collect()}
    assert exact.keys() == sketch.keys() and set(exact.values()) == {97}
    assert all(abs(sketch[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
