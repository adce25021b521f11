"""Readings are recovered from quoted numbers only; the payloads are made up for the test."""

import datetime as dt

import pytest

from gridpulse.sources import messages, salvage

WHEN = dt.datetime(2026, 11, 4, 6)

GOOD = {  # payload: the id and the power it holds
    '{"id": "4711", "powerConsumptionDiff": " 12.50 ", "name": "A", "lat": "1.5", "population": 7}': (4711, 12.5),
    ' {"id": "\\t-3 ", "powerConsumptionDiff": 1}\n': (-3, 1.0),
    '{"id": 5, "powerConsumptionDiff": "1e2"}': (5, 100.0),
}
BAD = ['{"id": "", "powerConsumptionDiff": 1}', '{"id": "1 2", "powerConsumptionDiff": 1}', '{"id": "1.5", "powerConsumptionDiff": 1}',
       '{"id": "5", "powerConsumptionDiff": null}', '{"id": "5"}', '{"id": "5", "powerConsumptionDiff": "null"}', '{"id": "0x1", "powerConsumptionDiff": 1}',
       '{"id": "99999999999999999999", "powerConsumptionDiff": 1}', '{"id": "5", "powerConsumptionDiff": "1"', '{"id": "1],[2", "powerConsumptionDiff": 1}',
       '{"id": true, "powerConsumptionDiff": "1"}', '{"id": "\\"5\\"", "powerConsumptionDiff": 1}', '["5", "1"]', "", None,
       '{"id": "5", "powerConsumptionDiff": "1"} {}', '{"id": "1-2", "powerConsumptionDiff": "1"}', '{"id": "007", "powerConsumptionDiff": 1}']


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    payloads = [*GOOD, *BAD, '{"id": 1, "powerConsumptionDiff": 2}']
    rows = [(None, None if p is None else p.encode(), "t", 0, i, WHEN, 0) for i, p in enumerate(payloads)]
    made = spark.createDataFrame(rows + rows[:4], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    path = str(tmp_path_factory.mktemp("messages"))
    messages.split_by_kind(messages.message_identities(made)).write.mode("append").partitionBy("kind").parquet(path)
    return path


def test_quoted_numbers_move_from_the_quarantine_to_the_readings(spark, stored):
    before = salvage.read_quarantine(spark, stored).count()
    assert before == len(GOOD) + len(BAD)
    for _ in range(2):  # the second run finds nothing to do
        salvage.salvage_quarantine(spark, stored)
        found = {r.offset: r for r in salvage.read_readings(spark, stored, "recovered").collect()}
        assert [(found[i].city_id, found[i].value) for i in sorted(found)] == list(GOOD.values())
        assert (found[0].name, found[0].lat, found[0].population) == ("A", None, 7)
        assert salvage.read_quarantine(spark, stored).count() == len(BAD)
        assert salvage.read_readings(spark, stored).count() == len(GOOD) + 1
