"""Offsets that a job has handled are kept as ranges, whatever order they come in."""

import random
import tempfile

from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.streaming import seen
from gridpulse.streaming.seen import SeenOffsets


def batch_of(spark, ids):
    return spark.createDataFrame([("t", p, o) for p, o in ids], "topic string, partition int, offset long")


def handle(spark, path, ids, batch_id, stop=False):
    offsets = SeenOffsets(spark, path)
    new = offsets.unseen(batch_of(spark, ids), batch_id)
    got = sorted((r.partition, r.offset) for r in new.collect())
    if not stop:
        offsets.add(new, batch_id)
    return got


def test_each_message_is_new_once(spark, monkeypatch):
    monkeypatch.setattr(seen, "BLOCK", 50)  # so that few offsets fill several blocks
    monkeypatch.setattr(seen, "CELL", 8)
    draw, path, known = random.Random(5), tempfile.mkdtemp(), set()
    for batch_id in range(5):
        ids = [(draw.randrange(2), 40 * batch_id + draw.randrange(60)) for _ in range(80)] + [(0, 3), (0, 3)]
        fresh = sorted(set(ids) - known)
        assert handle(spark, path, ids, batch_id, stop=True) == fresh  # stopped before its end and run again
        assert handle(spark, path, ids, batch_id) == fresh
        assert handle(spark, path, ids, batch_id) == fresh  # also if only the commit was missing
        known |= set(ids)


def test_cost_does_not_grow_with_earlier_batches(spark):
    path = tempfile.mkdtemp()
    for batch_id in range(4):
        handle(spark, path, [(0, o) for o in range(100 * batch_id, 100 * batch_id + 100)], batch_id)
    offsets = SeenOffsets(spark, path)
    assert offsets.unseen(batch_of(spark, [(0, 399), (0, 400)]), 4).count() == 1
    assert [tuple(r) for r in offsets.known.select("first", "last").collect()] == [(0, 399)]
    assert len(offsets.known.inputFiles()) == 1


def test_ranges_join(spark):
    rows = [("t", 0, a, b, 0) for a, b in ((5, 9), (0, 0), (1, 3), (7, 8), (10, 10), (12, 12))] + [("t", 1, 11, 11, 0)]
    merged = seen.merge_ranges(spark.createDataFrame(rows, f"{seen.RANGES}, block long"))
    assert sorted((r.partition, r["first"], r["last"]) for r in merged.collect()) == [(0, 0, 3), (0, 5, 10), (0, 12, 12), (1, 11, 11)]


def test_no_messages(spark):
    offsets = SeenOffsets(spark, tempfile.mkdtemp())
    none = offsets.unseen(batch_of(spark, [(0, 1)]).where(F.lit(False)), 0)
    offsets.add(none, 0)
    assert none.count() == 0 and set(schemas.MESSAGE_ID) <= set(none.columns)


def test_a_first_batch_is_shuffled_once(spark):
    messages = spark.createDataFrame([("t", 0, 5, "a"), ("t", 0, 5, "a")], "topic string, partition int, offset long, value string")
    fresh = SeenOffsets(spark, f"{tempfile.mkdtemp()}/seen").unseen(messages, 0)
    assert fresh._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert fresh.count() == 1


def test_full_stretches_of_offsets_become_one_range(spark):
    offsets = [o for o in range(-64, 200) if o != 70]
    ranges = seen.offset_ranges(batch_of(spark, [(0, o) for o in offsets]))
    got = sorted((r["first"], r["last"]) for r in ranges.collect())
    assert [o for first, last in got for o in range(first, last + 1)] == offsets
    assert {(-64, -1), (0, 63), (128, 191)} <= set(got)


def test_messages_are_shuffled_once_before_decoding(spark):
    messages = spark.createDataFrame([("t", 0, 5, "a"), ("t", 0, 5, "a"), ("t", 0, 6, "b")], "topic string, partition int, offset long, value string")
    rows = seen.one_of_each(messages, lambda m: m.withColumn("value", F.upper("value")))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("upper") < plan.index("Exchange")
    assert sorted(r.value for r in rows.collect()) == ["A", "B"]
