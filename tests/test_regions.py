"""Nearness across the date line and the poles, and the laws of regional power."""

import datetime as dt

import pytest

from gridpulse.operators import regions

T = dt.datetime(2026, 11, 4, 6)
ROWS = [(T, 1, 10.0, 0.0, 180.0), (T, 2, 20.0, 0.0, -179.9), (T, 3, 1.0, 89.99, 10.0), (T, 4, 2.0, 89.99, -170.0), (T, 5, 4.0, None, 10.0),
        (T, 6, 5.0, 0.0, 180.0), (T + dt.timedelta(seconds=1), 2, 7.0, 0.0, -179.9), (T, 7, 3.0, 50.0, 8.0)]


@pytest.fixture(scope="module")
def current(spark):
    return spark.createDataFrame(ROWS, "timewindow timestamp, city_id long, power double, lat float, lon float")


def found(rows):
    return {(r.timewindow, r.city_id): (r.nearby_cities, r.nearby_power) for r in rows.collect()}


def test_near_cities(current):
    got = found(regions.regional_power(current, 25))
    assert got == {(T, 1): (3, 35.0), (T, 2): (3, 35.0), (T, 6): (3, 35.0), (T, 3): (2, 3.0), (T, 4): (2, 3.0), (T, 5): (None, None),
                   (T, 7): (1, 3.0), (T + dt.timedelta(seconds=1), 2): (1, 7.0)}


def test_a_larger_radius_never_finds_fewer(current):
    counts = [{k: v[0] or 0 for k, v in found(regions.regional_power(current, r)).items()} for r in (0, 5, 25, 12_000, 21_000)]
    assert all(a[k] <= b[k] for a, b in zip(counts, counts[1:]) for k in a)
    assert counts[0][T, 1] == 2 and counts[0][T, 2] == 1 and counts[-1][T, 7] == 6


def test_negative_radius(current):
    with pytest.raises(ValueError):
        regions.regional_power(current, -1)
