"""Store semantics and lookups on a small hand-built store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.operators import lookups, store, windows

BASE = dt.datetime(2026, 11, 4, 6, 0, 0)


def at(ms):
    return BASE + dt.timedelta(milliseconds=ms)


@pytest.fixture(scope="module")
def written(spark):
    data = [(at(0), 1, 10.0), (at(500), 1, 2.5), (at(1000), 2, 4.0), (at(14999), 1, 1.0),
            (at(15000), 1, 8.0), (at(40000), 2, 0.5)]
    readings = spark.createDataFrame(data, "ts timestamp, city_id long, value double")
    cities = spark.createDataFrame([(1, "Nordhafen", 50.5, 8.25, 600, 40.0), (2, "Lindenau", 51.0, 9.5, 300, 77.5)],
                                   "city_id long, name string, lat float, lon float, population int, area float")
    rows = windows.enriched_windows(readings, cities)
    writes = rows.select("*", F.col("timewindow").alias("written_at"),
                         (F.unix_millis("timewindow") / 1000).cast("long").alias("batch_id"))
    marks = writes.groupBy("batch_id").agg(F.max("timewindow").alias("timewindow")) \
        .select("batch_id", "timewindow", F.col("timewindow").alias("written_at"))
    return writes.select(*schemas.STORED_COLUMNS).cache(), marks.cache()


def test_upsert_and_latest_attributes(spark, written):
    writes, _ = written
    rewrite = writes.where((F.col("city_id") == 1) & (F.col("timewindow") == at(30000))) \
        .select("timewindow", "city_id", "lat", "lon", F.lit("Neuhafen").alias("name"), "area", "population",
                F.lit(7.0).alias("power"), F.lit(at(31000)).cast("timestamp").alias("written_at"),
                F.lit(10 ** 9).cast("long").alias("batch_id"))
    all_writes = writes.unionByName(rewrite).unionByName(writes)
    current = store.upsert_by_key(all_writes)
    assert current.count() == 60
    assert sorted(store.upsert_by_key(current).collect()) == sorted(current.collect())
    assert current.where(F.col("name") == "Neuhafen").count() == 1
    by_city = store.latest_attributes(all_writes).where(F.col("city_id") == 1)
    assert {r.name for r in by_city.collect()} == {"Neuhafen"} and by_city.count() == 30


def _ms(rel):
    return int(at(rel).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _rel(t):
    return int((t - BASE).total_seconds() * 1000)
