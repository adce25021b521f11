"""Single odd rows neither end a job nor slip through.  All payloads, names and paths are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.payload import decode_payloads
from gridpulse.functions.text import name_key
from gridpulse.operators import lookups
from gridpulse.plans import streams
from gridpulse.sources.city_feed import parse_city_lines
from gridpulse.operators.quality import city_master_quality

GOOD = '{"id": 7, "name": "Aa", "powerConsumptionDiff": 1.5}'


@pytest.mark.parametrize("payload, reason", [
    (GOOD.encode(), None),
    (b" \n" + GOOD.encode() + b"\t", None),
    (GOOD[:-1].encode() + b', "x": 1, "x": 2}', None),
    (GOOD.encode() + b"}", "not_json"),
    (GOOD.encode() + b' {"a": 1}', "not_json"),
    (GOOD.encode() + b', {"a": 1}', "not_json"),
    (GOOD.encode() + b" junk {}", "not_json"),
    (GOOD.replace("Aa", "A?").encode().replace(b"?", b"\xff"), "not_json"),
    (None, "null_value"),
])
def test_only_one_whole_object_decodes(spark, payload, reason):
    from gridpulse.config import use_utc
    use_utc(spark)
    row = decode_payloads(spark.createDataFrame([(payload,)], "value binary")).first()
    assert row.reason == reason
    assert (row.p_id, row.p_powerConsumptionDiff) == ((7, 1.5) if reason is None else (row.p_id, row.p_powerConsumptionDiff))


def test_long_quoted_name_parses(spark):
    name = 'N""' * 50_000
    row = parse_city_lines(spark.createDataFrame([("f", 1, f'12345678,1.5,2.5,3.5,"{name}",9\r')],
                                                 "file_name string, line_no int, line string")).first()
    assert row.reason is None and row.name == 'N"' * 50_000 and row.population == 9


def test_time_out_of_range_is_a_miss(spark, data_root):
    writes = spark.read.parquet(f"{data_root}/sf0.001/power_windows.parquet")
    assert lookups.snapshot_at(writes, 9223372036854775807).count() == 0


def test_names_match_across_kinds_of_blanks(spark):
    row = spark.range(1).select(name_key(F.lit(" Bad  Aa ")), name_key(F.lit("bad aa"))).first()
    assert row[0] == row[1]


def test_streams_read_a_file_and_a_folder_alike(spark, data_root):
    """Part files in partition order, with a copy and a late message in the last one."""
    whole = spark.read.parquet(f"{data_root}/sf0.001/meter_messages.parquet").select(*schemas.MESSAGE_COLUMNS)
    folder = tempfile.mkdtemp()
    for partition in sorted(r[0] for r in whole.select("partition").distinct().collect()):
        whole.where(F.col("partition") == partition).coalesce(1).write.mode("append").parquet(f"{folder}/meter_messages.parquet")
    one = streams.stream_dedup_messages(spark, f"{data_root}/sf0.001")
    many = streams.stream_dedup_messages(spark, folder)
    key = schemas.MESSAGE_ID
    want = sorted(whole.select(*key).distinct().collect())
    assert sorted(one.select(*key).collect()) == want
    assert sorted(many.select(*key).collect()) == want


def test_late_files_lose_nothing(spark, data_root):
    """One file per micro-batch: later files hold older messages, and one file comes twice."""
    from gridpulse.streaming.ingest import read_readings_table, run_ingest
    from gridpulse.streaming.sources import message_stream
    from gridpulse.sources.messages import decode_readings
    whole = spark.read.parquet(f"{data_root}/sf0.001/meter_messages.parquet").select(*schemas.MESSAGE_COLUMNS)
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    slices = [F.hour("timestamp") * 60 + F.minute("timestamp") >= 450, F.hour("timestamp") * 60 + F.minute("timestamp") < 450]
    for part in [slices[0], slices[1], slices[0]]:
        whole.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        query = run_ingest(spark, message_stream(spark, f"{folder}/in", options={"maxFilesPerTrigger": "1"}), root)
        query.processAllAvailable()
        query.stop()
    key = schemas.MESSAGE_ID
    assert sorted(read_readings_table(spark, root).select(*key).collect()) == sorted(decode_readings(whole).select(*key).collect())


def test_any_white_space_at_the_edges_of_names_counts(spark):
    names = ["Aue", "\u00a0Aue", "Aue ", "\u2003Bad Aue", None, "Bad\u00a0Aue"]
    cities = spark.createDataFrame([(i, name, 1.0, 1.0, 1, 1.0) for i, name in enumerate(names)], schemas.CITY)
    assert city_master_quality(cities).where("rule = 'untrimmed_name'").first().cities == 3
