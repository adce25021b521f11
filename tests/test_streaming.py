"""Streaming sums: late readings, stream equal to batch, replay safety."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.operators import windows as batch_windows
from gridpulse.sources import messages as msg
from gridpulse.streaming import windows
from gridpulse.streaming.sources import message_stream

BASE = dt.datetime(2026, 11, 4, 6, 0, 0)


def _write_batch(spark, folder, name, rows):
    data = [(None, ('{"id":%d,"powerConsumptionDiff":%s}' % (city, value)).encode(), "t", 0, off,
             BASE + dt.timedelta(milliseconds=ms), 0) for off, (ms, city, value) in rows]
    tmp = tempfile.mkdtemp(dir=folder)
    spark.createDataFrame(data, schemas.MESSAGE).coalesce(1).write.parquet(f"{tmp}/out")
    part = [f for f in os.listdir(f"{tmp}/out") if f.endswith(".parquet")][0]
    os.rename(f"{tmp}/out/{part}", f"{folder}/src/{name}.parquet")


def test_late_readings_count_only_in_open_windows(spark):
    folder = tempfile.mkdtemp()
    os.makedirs(f"{folder}/src")
    stream = message_stream(spark, f"{folder}/src", pattern="*.parquet", parallelism=2, options={"maxFilesPerTrigger": "1"})
    q = windows.run_sliding_power(spark, stream, f"{folder}/job")
    batches = [[(0, 1, 1)], [(20000, 1, 2)], [(20500, 1, 4)], [(10000, 1, 8), (1000, 1, 16)], [(60000, 1, 0)]]
    off = 0
    try:
        for i, b in enumerate(batches):
            rows = []
            for r in b:
                rows.append((off, r))
                off += 1
            if i == 2:
                rows.append((off - 1, b[0]))  # a redelivered copy of the same message
            _write_batch(spark, folder, f"b{i}", rows)
            q.processAllAvailable()
    finally:
        q.stop()
    got = {int((r.timewindow - BASE).total_seconds() * 1000): r.power
           for r in windows.read_sums(spark, f"{folder}/job").collect()}
    want = {t: 1.0 for t in range(1000, 16000, 1000)}
    want.update({t: 14.0 for t in range(21000, 26000, 1000)})
    want.update({t: 6.0 for t in range(26000, 36000, 1000)})
    assert got == want


def test_windows_close_by_the_exact_watermark(spark):
    """With the newest reading at 10.9 s and a delay of 0.5 s, the window that ends at 10 s is complete."""
    folder = tempfile.mkdtemp()
    os.makedirs(f"{folder}/src")
    _write_batch(spark, folder, "one", list(enumerate([(0, 1, 1), (10900, 1, 2)])))
    q = windows.run_sliding_power(spark, message_stream(spark, f"{folder}/src"), f"{folder}/job", delay="500 ms")
    q.processAllAvailable()
    q.stop()
    ends = [(r.timewindow - BASE).total_seconds() for r in windows.read_sums(spark, f"{folder}/job").collect()]
    assert sorted(ends) == list(range(1, 11))


def test_stream_equals_batch_on_closed_windows(spark, data_root):
    base = f"{data_root}/sf0.001"
    run = tempfile.mkdtemp()
    stream = message_stream(spark, base, pattern="meter_messages.parquet")
    q = windows.run_sliding_power(spark, stream, run)
    q.processAllAvailable()
    q.stop()
    streamed = windows.read_sums(spark, run)
    readings = msg.decode_readings(spark.read.parquet(f"{base}/meter_messages.parquet"))
    newest = readings.agg(F.max("ts")).first()[0]
    batch = batch_windows.sliding_power(readings).where(F.col("timewindow") <= newest)
    a = sorted((r.timewindow, r.city_id, round(r.power, 6)) for r in streamed.collect())
    b = sorted((r.timewindow, r.city_id, round(r.power, 6)) for r in batch.collect())
    assert a == b


def test_closed_windows_are_made_after_the_shuffle(spark):
    sums = spark.createDataFrame([(7, 10, 1.5), (7, 12, 2.0), (8, 30, 9.0)], "city_id long, slot long, value double")
    closed = windows.ClosedWindows(sums, steps=3, slide=1_000_000, after=11, until=14)
    rows = closed.rows(16)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange")
    got = {(int(r.timewindow.timestamp()), r.city_id): r.power for r in rows.collect()}
    assert got == {(12, 7): 1.5, (13, 7): 3.5, (14, 7): 2.0}
    assert int(closed.newest(spark.createDataFrame([(7,)], "city_id long")).timestamp()) == 14
    assert closed.newest(spark.createDataFrame([(8,)], "city_id long")) is None
