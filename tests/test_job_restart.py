"""The continuous store job survives a stop and a replayed batch."""

import os
import tempfile

from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.sources import window_store
from gridpulse.streaming import windows
from gridpulse.streaming.sources import message_stream


def _split_messages(spark, base, folder, parts=("a", "b")):
    """Message files cut at the median message time, placed in ``folder/src``."""
    messages = spark.read.parquet(f"{base}/meter_messages.parquet")
    micros = messages.select(F.unix_micros("timestamp").alias("t"))
    cut = micros.approxQuantile("t", [0.5], 0.0)[0]
    halves = {"a": messages.where(F.unix_micros("timestamp") <= cut),
              "b": messages.where(F.unix_micros("timestamp") > cut)}
    for name in parts:
        tmp = tempfile.mkdtemp(dir=folder)
        halves[name].coalesce(1).write.parquet(f"{tmp}/out")
        f = [x for x in os.listdir(f"{tmp}/out") if x.endswith(".parquet")][0]
        os.rename(f"{tmp}/out/{f}", f"{folder}/src/{name}.parquet")


def _run(spark, folder, root, cities):
    stream = message_stream(spark, f"{folder}/src", pattern="*.parquet", parallelism=2, options={"maxFilesPerTrigger": "1"})
    query = windows.run_power_window_job(spark, stream, cities, root)
    query.processAllAvailable()
    query.stop()


def _rows(df):
    return sorted((r.timewindow, r.city_id, round(r.power, 6), r.batch_id) for r in df.collect())


def _sums(df):
    return sorted((r.timewindow, r.city_id, round(r.power, 6)) for r in df.collect())


def test_stop_and_resume_equals_one_run(spark, data_root):
    base = f"{data_root}/sf0.001"
    cities = spark.read.parquet(f"{base}/cities.parquet")
    whole = tempfile.mkdtemp()
    os.makedirs(f"{whole}/src")
    _split_messages(spark, base, whole)
    _run(spark, whole, f"{whole}/job", cities)
    one_run, _, _ = windows.power_window_tables(spark, f"{whole}/job")

    split = tempfile.mkdtemp()
    os.makedirs(f"{split}/src")
    _split_messages(spark, base, split, parts=("a",))
    _run(spark, split, f"{split}/job", cities)
    _split_messages(spark, base, split, parts=("b",))
    _run(spark, split, f"{split}/job", cities)
    resumed, _, marker = windows.power_window_tables(spark, f"{split}/job")
    assert _sums(resumed) == _sums(one_run)
    assert marker.first().timewindow == resumed.agg(F.max("timewindow")).first()[0]


def test_restart_and_replay_change_nothing(spark, data_root):
    base = f"{data_root}/sf0.001"
    cities = spark.read.parquet(f"{base}/cities.parquet")
    folder = tempfile.mkdtemp()
    os.makedirs(f"{folder}/src")
    _split_messages(spark, base, folder)
    root = f"{folder}/job"
    _run(spark, folder, root, cities)
    by_time, by_city, marker = windows.power_window_tables(spark, root)
    first = _rows(by_time)
    assert first and _rows(by_city) == first
    mark = marker.first()
    assert mark.timewindow == by_time.agg(F.max("timewindow")).first()[0]

    _run(spark, folder, root, cities)
    again, _, marker_again = windows.power_window_tables(spark, root)
    assert _rows(again) == first
    assert marker_again.first() == mark

    writer = windows.WindowStoreWriter(cities, f"{root}/power_by_time", f"{root}/power_by_city",
                                       f"{root}/lastwindow")
    replay = by_time.where(F.col("batch_id") == F.lit(min(r[3] for r in first))).select(
        "timewindow", "city_id", "power")
    writer(replay, int(min(r[3] for r in first)))
    replayed, _, marker_replayed = windows.power_window_tables(spark, root)
    assert _rows(replayed) == first
    assert marker_replayed.first() == mark
    assert set(schemas.STORED_COLUMNS) <= set(replayed.columns)
    assert window_store.read_marker(spark, f"{root}/lastwindow").count() == 1
