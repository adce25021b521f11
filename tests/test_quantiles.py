"""Approximate quantiles return a city's own value within the rank tolerance."""

import datetime as dt
import math
import random

from gridpulse.operators import analytics

BASE = dt.datetime(2026, 11, 4, 5, 0, 0)


def test_quantile_ranks_within_tolerance(spark):
    rnd = random.Random(11)
    rows, values = [], {}
    for city, n in ((1, 1), (2, 7), (3, 100), (4, 2500)):
        vals = [round(rnd.uniform(0, 5000), 2) for _ in range(n)]
        values[city] = sorted(vals)
        rows += [(BASE + dt.timedelta(seconds=i), city, v) for i, v in enumerate(vals)]
    current = spark.createDataFrame(rows, "timewindow timestamp, city_id long, power double")
    out = {r.city_id: (r.p50, r.p95) for r in analytics.approx_power_quantiles(current).collect()}
    for city, vals in values.items():
        n = len(vals)
        for q, got in ((0.5, out[city][0]), (0.95, out[city][1])):
            assert got in vals
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
