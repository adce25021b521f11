"""Population intervals and weighted draws."""

import math

from gridpulse.operators import sampling

CITIES = [(1, "Sudhafen", 50.5, 8.25, 600, 40.0), (2, "Lindenau", 51.0, 9.5, 300, 77.5),
          (3, "Leerdorf", 48.25, 11.0, 0, 12.0), (4, "Ort", 53.75, 7.5, 100, 25.0),
          (5, "Ohne", 50.0, 8.0, None, 1.0)]
SCHEMA = "city_id long, name string, lat float, lon float, population int, area float"


def test_intervals(spark):
    cities = spark.createDataFrame(CITIES, SCHEMA)
    got = {r.city_id: (r.weight, r.lo, r.hi) for r in sampling.cumulative_weight(cities).collect()}
    assert got == {1: (600, 0, 600), 2: (300, 600, 900), 3: (0, 900, 900), 4: (100, 900, 1000),
                   5: (0, 1000, 1000)}
    assert sampling.total_weight(cities).first().total == 1000


def test_draws_follow_weights_and_ignore_partitioning(spark):
    cities = spark.createDataFrame(CITIES, SCHEMA)
    n = 20000
    a = sampling.weighted_sample(spark, cities, n=n, seed=3)
    b = sampling.weighted_sample(spark, cities.repartition(3), n=n, seed=3)
    rows = sorted(a.collect())
    assert rows == sorted(b.collect())
    assert [r.draw_id for r in rows] == list(range(n))
    counts = {}
    for r in rows:
        counts[r.city_id] = counts.get(r.city_id, 0) + 1
    assert set(counts) <= {1, 2, 4}
    for cid, w in ((1, 600), (2, 300), (4, 100)):
        p = w / 1000
        assert abs(counts.get(cid, 0) - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
