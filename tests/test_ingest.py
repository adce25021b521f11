"""Continuous ingestion keeps each message once across copies and restarts."""

import os
import tempfile

from gridpulse.sources import messages as msg
from gridpulse.streaming import ingest
from gridpulse.streaming.sources import message_stream


def _drain(q):
    q.processAllAvailable()
    q.stop()


def test_ingest_equals_batch_decode_and_rerun_adds_nothing(spark, data_root):
    base = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp()
    stream = message_stream(spark, base, pattern="meter_messages.parquet", parallelism=2)
    _drain(ingest.run_ingest(spark, stream, root))
    got = ingest.read_readings_table(spark, root)
    want = msg.decode_readings(spark.read.parquet(f"{base}/meter_messages.parquet"))
    cols = ["topic", "partition", "offset", "city_id", "value"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
    rejects = spark.read.parquet(f"{root}/quarantine")
    assert rejects.count() == rejects.select("topic", "partition", "offset").distinct().count()

    stream = message_stream(spark, base, pattern="meter_messages.parquet", parallelism=2)
    _drain(ingest.run_ingest(spark, stream, root))
    assert ingest.read_readings_table(spark, root).count() == got.count()
    assert os.path.isdir(f"{root}/checkpoint")
