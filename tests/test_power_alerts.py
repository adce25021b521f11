"""Alerts are raised while they last, and a stop neither splits nor repeats them."""

import datetime as dt
import math

import pytest

from gridpulse.streaming.alerts import STEPS, USUAL_ROWS, AlertWriter, with_usual

START = dt.datetime(2026, 11, 4, 6)


def windows(spark, power, first=0):
    rows = [(START + dt.timedelta(seconds=first + i), 1, p) for i, p in enumerate(power) if p is not None]
    return spark.createDataFrame(rows, "timewindow timestamp, city_id long, power double")


def alerts(spark, root):
    """(first second, last second, peak, rows) of each alert, as its newest batch left it."""
    newest = {}
    for r in sorted(spark.read.parquet(f"{root}/alerts").collect(), key=lambda r: r.batch_id):
        newest[r.raised_at] = (int((r.raised_at - START).total_seconds()), int((r.last - START).total_seconds()), r.peak_power, r.windows)
    return sorted(newest.values())


def test_batches_agree_with_one_run(spark, tmp_path):
    power = [9.0] * 30 + [1.0] * 60 + [5.0, 6.0, 5.0, 5.0, 1.0, 7.0, None, 7.0] + [1.0] * 5
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    AlertWriter(spark, whole)(windows(spark, power), 0)
    cuts = [0, 40, 92, 93, 96, 97, len(power)]
    for batch, (a, b) in enumerate(zip(cuts, cuts[1:])):
        for _ in range(2 if batch in (2, 3) else 1):  # a stopped batch runs again
            AlertWriter(spark, parts)(windows(spark, power[a:b], a), batch)
        if batch == 1:
            assert alerts(spark, parts) == [(90, 91, 6.0, 2)]  # reported before it is over
    assert alerts(spark, parts) == alerts(spark, whole) == [(90, 93, 6.0, 4), (95, 95, 7.0, 1), (97, 97, 7.0, 1)]


def test_usual_power_is_the_mean_of_the_rows_before(spark):
    power = [float(i * i % 97) for i in range(130)]
    rows = with_usual(windows(spark, power))
    got = rows.orderBy("timewindow").collect()
    assert [r.usual for r in got[:USUAL_ROWS]] == [None] * USUAL_ROWS
    assert [r.usual for r in got[USUAL_ROWS:]] == pytest.approx([sum(power[i - USUAL_ROWS:i]) / USUAL_ROWS for i in range(USUAL_ROWS, len(power))])
    assert [r.age for r in got] == [USUAL_ROWS + 1] * 70 + [USUAL_ROWS] * 59 + [1]
    assert math.prod(STEPS) == USUAL_ROWS
    assert rows._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1  # every step works on the same order
