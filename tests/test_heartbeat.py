"""A heartbeat closes windows while no reading arrives."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.streaming import windows
from gridpulse.streaming.sources import message_stream


def test_heartbeat_closes_the_last_windows(spark):
    folder = tempfile.mkdtemp()
    os.makedirs(f"{folder}/src")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # Two made-up readings of one city, stamped shortly ahead of the clock so
    # that they arrive before the heartbeat overtakes them.
    rows = [(None, b'{"id":1,"powerConsumptionDiff":2.5}', "t", 0, 0, now + dt.timedelta(seconds=45), 0),
            (None, b'{"id":1,"powerConsumptionDiff":1.5}', "t", 0, 1, now + dt.timedelta(seconds=46), 0)]
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.parquet(f"{folder}/src/part")
    cities = spark.createDataFrame([(1, "Nordhafen", 50.0, 8.0, 10, 1.0)],
                                   "city_id long, name string, lat float, lon float, population int, area float")
    stream = message_stream(spark, f"{folder}/src/part", parallelism=2, options={"maxFilesPerTrigger": "1"})
    root = f"{folder}/job"
    query = windows.run_power_window_job(spark, stream, cities, root, trigger="1 second", clock=windows.live_clock(spark))
    try:
        deadline = time.time() + 200
        done = False
        while time.time() < deadline and not done:
            time.sleep(2)
            try:
                got = windows.power_window_tables(spark, root)[0]
                done = got.where(F.col("power") == 4.0).count() > 0 and got.count() >= 15
            except Exception:
                # The table may not exist yet, or a batch folder is being replaced.
                done = False
    finally:
        query.stop()
    table = windows.power_window_tables(spark, root)[0]
    assert table.where(F.col("city_id").isNull()).count() == 0
    assert table.count() >= 15
