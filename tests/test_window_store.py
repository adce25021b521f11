"""Layout of the stored window tables, and backfills into them."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.config import new_run_dir
from gridpulse.plans import store
from gridpulse.sources import window_store
from gridpulse.sources.tables import read_power_windows

START = dt.datetime(2026, 11, 4, 3, 0, 0)


def backlog(spark):
    """One made-up batch with four hours of windows."""
    return spark.range(4 * 60 * 20).select(
        F.timestamp_seconds(F.unix_seconds(F.lit(START)) + F.floor(F.col("id") / 20) * 60).alias("timewindow"),
        (F.col("id") % 20).alias("city_id"), F.lit(1.5).cast("float").alias("lat"), F.lit(2.5).cast("float").alias("lon"),
        F.lit("Lindenau").alias("name"), F.lit(3.0).cast("float").alias("area"), F.lit(4).alias("population"),
        F.col("id").cast("double").alias("power"), F.lit(START).alias("written_at"), F.lit(7).cast("long").alias("batch_id")) \
        .select(*schemas.STORED_COLUMNS)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_open_only_their_files(spark):
    rows, by_time, by_city = backlog(spark), new_run_dir(spark, "by_time"), new_run_dir(spark, "by_city")
    for _ in range(2):
        window_store.write_by_time(rows, by_time)
        window_store.write_by_city(rows, by_city)
    want = sorted(rows.collect())
    assert sorted(window_store.read_store(spark, by_time).collect()) == want
    assert sorted(window_store.read_store(spark, by_city).collect()) == want

    hour = window_store.read_times(spark, by_time, START + dt.timedelta(hours=1), START + dt.timedelta(minutes=119))
    assert hour.count() == 60 * 20
    assert "isnotnull(hour" in plan(hour).split("PartitionFilters: [")[1].split("]")[0]
    told = "spark.sql.sources.bucketing.autoBucketedScan.enabled"  # else buckets are skipped without a word in the plan
    spark.conf.set(told, "false")
    city = window_store.read_city(spark, by_city, 11)
    assert f"SelectedBucketsCount: 1 out of {window_store.BUCKETS}" in plan(city)
    assert city.count() == 4 * 60
    spark.conf.unset(told)


def test_newest_windows_come_first(spark):
    rows, path = backlog(spark), new_run_dir(spark, "by_city")
    window_store.write_by_city(rows.where("timewindow < '2026-11-04 03:10:00'"), path)
    times = [r.timewindow for r in window_store.read_city(spark, path, 11).collect()]
    assert len(times) == 10 and times == sorted(times, reverse=True)


@pytest.mark.parametrize("write", [window_store.write_by_time, window_store.write_by_city])
def test_a_replay_replaces_the_whole_batch(spark, write):
    rows, path = backlog(spark), new_run_dir(spark, "replayed")
    other = rows.where("city_id = 3").withColumn("batch_id", F.lit(8).cast("long"))
    write(rows.unionByName(other), path)
    again = rows.where("city_id = 5 and timewindow >= '2026-11-04 05:00:00'")  # fewer cities and hours than before
    write(again, path)
    assert sorted(window_store.read_store(spark, path).collect()) == sorted(again.unionByName(other).collect())


def test_the_marked_window_opens_one_hour(spark):
    by_time, marker = new_run_dir(spark, "by_time"), new_run_dir(spark, "marker")
    window_store.write_by_time(backlog(spark), by_time)
    at = START + dt.timedelta(hours=2, minutes=5)
    window_store.write_marker(spark, marker, at, 7, START)
    rows = window_store.read_marked_window(spark, by_time, marker)
    assert sorted(r.city_id for r in rows.collect()) == list(range(20)) and {r.timewindow for r in rows.collect()} == {at}
    scan = next(line for line in plan(rows).splitlines() if "hour#" in line and "PartitionFilters" in line)
    assert "Subquery" in scan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_the_marker_survives_a_stopped_write(spark):
    path, at = new_run_dir(spark, "marker"), START
    assert window_store.read_marker(spark, path).count() == 0
    assert window_store.write_marker(spark, path, at, 1, at) and not window_store.write_marker(spark, path, at, 1, at)
    before = window_store.read_marker(spark, path)
    assert window_store.write_marker(spark, path, at + dt.timedelta(seconds=1), 2, at)
    assert before.first().batch_id == 1  # still in its place when the next one is written
    assert [r.batch_id for r in window_store.read_marker(spark, path).collect()] == [2]


def test_compaction_merges_loads(spark):
    path, small = new_run_dir(spark, "by_time"), new_run_dir(spark, "compacted")
    rows = backlog(spark).where("timewindow < '2026-11-04 03:10:00'").withColumn("batch_id", F.unix_seconds("timewindow"))
    for minute in range(4):
        window_store.write_by_time(rows.where(F.minute("timewindow") == minute), path)
    stored = window_store.read_store(spark, path)
    window_store.write_by_time(stored, small)
    assert sorted(window_store.read_store(spark, small).collect()) == sorted(stored.collect())
    assert len(_files(small)) == 1 and len(_files(path)) == 4


def test_backfill_over_stored_windows(spark, data_root):
    """A backfill corrects stored windows, leaves others alone, and changes nothing when it runs again."""
    base, path = f"{data_root}/sf0.001", new_run_dir(spark, "backfilled")
    window_store.write_by_time(read_power_windows(spark, base), path)
    before = window_store.read_store(spark, path).count()
    first, last = dt.datetime(2026, 11, 4, 6, 1), dt.datetime(2026, 11, 4, 6, 5)
    once = sorted(store.backfill_store(spark, base, path, first, last).collect())
    assert once and len({(r.written_at, r.batch_id) for r in once}) == 1
    assert window_store.read_store(spark, path).count() == before + len(once)

    wrong = window_store.read_times(spark, path, first, last).where(F.col("city_id") == once[0].city_id) \
        .withColumns({"power": F.col("power") + 1, "written_at": F.col("written_at") + F.expr("interval 1 day"),
                      "batch_id": F.col("batch_id") + 1})
    changed = wrong.count()
    window_store.write_by_time(wrong, path)
    overlapping = [sorted(store.backfill_store(spark, base, path, first, last).collect()) for _ in range(2)]
    assert overlapping[0] == overlapping[1]
    assert [r[:8] for r in overlapping[0]] == [r[:8] for r in once]
    assert window_store.read_store(spark, path).count() == before + len(once) + 2 * changed


def _files(path):
    return glob.glob(f"{path.removeprefix('file:')}/{window_store.ROWS}/**/*.parquet", recursive=True)
