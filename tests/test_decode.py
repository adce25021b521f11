"""Payload decoding on made-up messages, including malformed ones."""

import datetime as dt
import json

from gridpulse.sources import messages as msg

TS = dt.datetime(2026, 11, 4, 6, 0, 0)


def messages(spark, payloads):
    rows = [(None, None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8")),
             "t", 0, i, TS, 0) for i, p in enumerate(payloads)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


# All payloads below are made up for the test.
PAYLOADS = [
    '{"id":1,"name":"Nordhafen","lat":50.5,"lon":8.25,"population":600,"area":40,"powerConsumptionDiff":12.5}',
    ' \n{"id":2,"name":"S\\u00fcdstadt","powerConsumptionDiff":3}\n ',
    '{"id":"3","powerConsumptionDiff":1.0}',
    '{"id":4.0,"powerConsumptionDiff":1.0}',
    '{"id":5,"powerConsumptionDiff":"7.5"}',
    '{"id":6,"powerConsumptionDiff":null}',
    '{"id":7,"name":"Ost',
    None,
    b"\xac\xed\x00\x05sr\x00\x05Power",
    '[1,2,3]',
    '{"id":8,"powerConsumptionDiff":1.0E6,"lat":"48.1","population":12.5,"comment":"' + "x" * 3000 + '"}',
    '{"id":9,"powerConsumptionDiff":-4}',
]


def test_reasons_and_fields(spark):
    ids = {r.offset: r for r in msg.message_identities(messages(spark, PAYLOADS)).collect()}
    reasons = {o: r.reason for o, r in ids.items()}
    assert reasons == {0: None, 1: None, 2: "bad_id", 3: "bad_id", 4: "bad_reading", 5: "bad_reading",
                       6: "not_json", 7: "null_value", 8: "not_json", 9: "not_json", 10: None, 11: None}
    assert ids[1].name == "Südstadt" and ids[1].value_kw == 3.0 and ids[1].lat is None
    assert ids[10].value_kw == 1.0e6 and ids[10].lat is None and ids[10].population is None
    assert ids[0].population == 600 and abs(ids[0].area - 40.0) < 1e-6


def test_copies_give_one_reading(spark):
    df = messages(spark, PAYLOADS)
    doubled = df.unionByName(df)
    assert msg.decode_readings(doubled).count() == 4
    counts = {r.reason: r.messages for r in msg.message_rejects(doubled).collect()}
    assert counts == {"bad_id": 2, "bad_reading": 2, "not_json": 3, "null_value": 1}


def test_encode_round_trip(spark):
    readings = msg.decode_readings(messages(spark, PAYLOADS))
    encoded = msg.encode_readings(readings)
    back = msg.decode_readings(
        encoded.selectExpr("CAST(NULL AS BINARY) AS key", "payload AS value", "topic", "partition", "offset",
                           "TIMESTAMP'2026-11-04 06:00:00' AS timestamp", "0 AS timestampType"))
    cols = ["offset", "city_id", "value", "name", "lat", "lon", "population", "area"]
    assert sorted(readings.select(cols).collect()) == sorted(back.select(cols).collect())
    for row in encoded.collect():
        fields = json.loads(bytes(row.payload).decode("utf-8"))
        assert set(fields) == {"id", "name", "lat", "lon", "population", "area", "powerConsumptionDiff"}


def test_sums_count_a_repeated_message_once(spark):
    from gridpulse.operators import windows
    # Made-up readings spread over time, each delivered twice, among undecodable messages.
    sent = [(i % 3, i + 0.25, 700 * i) for i in range(40)]
    rows = [(None, ('{"id":%d,"powerConsumptionDiff":%s}' % (city, value)).encode(), "t", 1, i,
             TS + dt.timedelta(milliseconds=ms), 0) for i, (city, value, ms) in enumerate(sent)]
    bad = messages(spark, ["{", None, "[]"])
    df = spark.createDataFrame(rows + rows, bad.schema).unionByName(bad)
    want = {}
    for city, value, ms in sent:
        for end in range(ms // 1000 + 1, ms // 1000 + 16):
            want[end, city] = want.get((end, city), 0) + value
    got = {((r.timewindow - TS).total_seconds(), r.city_id): r.power
           for r in windows.sliding_power(msg.decode_readings(df)).collect()}
    assert got == want


def test_payloads_are_not_sorted_before_copies_are_brought_together(spark, data_root):
    found = msg.dedup_messages(spark.read.parquet(f"{data_root}/sf0.001/meter_messages.parquet"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange")


def test_newest_reading_may_be_older_than_the_newest_minute(spark):
    reading, broken = '{"id":1,"powerConsumptionDiff":1}', "{"
    made = lambda *timed: spark.createDataFrame([(None, p.encode(), "t", 0, i, TS + dt.timedelta(seconds=s), 0) for i, (s, p) in enumerate(timed)],
                                                messages(spark, [None]).schema)
    start = int(TS.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert msg.newest_reading_ms(made((0, reading), (40, reading), (50, broken))) == start + 40_000
    assert msg.newest_reading_ms(made((0, reading), (300, broken))) == start
    assert msg.newest_reading_ms(made((0, broken))) is None
    assert msg.newest_reading_ms(messages(spark, [])) is None
