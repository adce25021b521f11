"""Clustering and forecasting on small hand-built series."""

import datetime as dt

from gridpulse.operators import analytics

BASE = dt.datetime(2026, 11, 4, 5, 0, 0)


def current(spark, rows):
    data = [(BASE + dt.timedelta(seconds=s), c, float(p)) for s, c, p in rows]
    return spark.createDataFrame(data, "timewindow timestamp, city_id long, power double")


def test_forecast_extends_a_line_and_holds_a_single_point(spark):
    rows = [(s, 1, 100 + 2 * s) for s in range(10)] + [(5, 2, 42.0)]
    out = {(r.city_id, int((r.timewindow - BASE).total_seconds())): r.predicted_power
           for r in analytics.forecast_city_power(current(spark, rows), history=60, horizon=3).collect()}
    assert all(abs(out[(1, s)] - (100 + 2 * s)) < 1e-6 for s in (10, 11, 12))
    assert out[(2, 6)] == 42.0 and len(out) == 6


def test_clusters_cover_every_city(spark):
    rows = []
    for c in range(12):
        level = 100 if c < 6 else 5000
        rows += [(s, c, level + (s % 3) * (1 + c % 2)) for s in range(20)]
    cities = spark.createDataFrame([(c, 1000, 2.0) for c in range(11) if c != 3] + [(3, None, 0.0)], "city_id long, population int, area float")
    out = analytics.city_load_clusters(current(spark, rows), cities, k=2).collect()
    assert len(out) == 12 and {r.cluster for r in out} <= {0, 1}
    low = {r.cluster for r in out if r.city_id < 6}
    high = {r.cluster for r in out if r.city_id >= 6}
    assert len(low) == 1 and len(high) == 1 and low != high


def test_forecasts_hold_on_windows_that_were_held_out(spark):
    power = lambda s: 500 + 3 * s + (s % 2)
    held = current(spark, [(s, 1, power(s)) for s in range(100)])
    newer = current(spark, [(s, 1, power(s) if s >= 100 else -1) for s in range(90, 150)])
    for r in analytics.forecast_city_power(analytics.continued(held, newer), history=60, horizon=5).collect():
        s = int((r.timewindow - BASE).total_seconds())
        assert 150 <= s < 155 and abs(r.predicted_power - power(s)) < 2
