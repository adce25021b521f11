"""Versions of city attributes, the archive of minutes, and the comparison with raw messages, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.config import new_run_dir
from gridpulse.operators import store
from gridpulse.plans import store as jobs
from gridpulse.plans.readings import enriched_windows
from gridpulse.sources import window_store
from gridpulse.sources.tables import read_power_windows

START = dt.datetime(2026, 11, 4, 5, 0, 0)


def writes(spark, rows):
    """(seconds of window time, city, name, power, seconds of writing, batch)"""
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    return spark.createDataFrame([(at(w), city, None, 1.5, name, 2.0, 7, float(power), at(made), batch)
                                  for w, city, name, power, made, batch in rows], schemas.STORED_WINDOW)


def test_versions_cross_chunk_borders(spark):
    names = ["Aue", "Aue", "Aue", "Bad Aue", "Bad Aue", None, None, "Aue", "Aue"]
    rows = [(400 * i, 1, name, 1, 400 * i, i) for i, name in enumerate(names)]  # chunks of 600 s cut between equal ones
    rows += rows[:3] + [(0, 2, "Leer", 1, 50, 0), (10, 2, "Leer", 1, 50, 1), (20, 2, "Leer ", 1, 50, 1)]
    got = store.city_attribute_history(writes(spark, rows)).orderBy("city_id", "version").collect()
    seconds = lambda t: None if t is None else (t - START).total_seconds()
    assert [(r.city_id, r.version, r.name, seconds(r.valid_from), seconds(r.valid_to)) for r in got] == [
        (1, 1, "Aue", 0, 1200), (1, 2, "Bad Aue", 1200, 2000), (1, 3, None, 2000, 2800), (1, 4, "Aue", 2800, None),
        (2, 1, "Leer", 50, 50), (2, 2, "Leer ", 50, None)]
    assert store.city_attribute_history(writes(spark, [])).count() == 0


def test_last_version_holds_the_latest_attributes(spark, data_root):
    table = read_power_windows(spark, f"{data_root}/sf0.01")
    last = store.city_attribute_history(table).where("valid_to is null").select("city_id", *schemas.ATTRIBUTES)
    latest = store.latest_attributes(table).select("city_id", *schemas.ATTRIBUTES).distinct()
    assert last.exceptAll(latest).count() == latest.exceptAll(last).count() == 0


def test_archive_keeps_the_fuller_summary(spark):
    path = new_run_dir(spark, "archive")
    archived = lambda: {(r.city_id, (r.minute - START).total_seconds()): (r.windows, r.min_power, r.mean_power, r.max_power)
                        for r in window_store.read_archive(spark, path).collect()}
    save = lambda rows, run: window_store.archive_summaries(spark, path, store.minute_summaries(writes(spark, rows)), run)
    first = [(1, 1, "a", 2, 1, 1), (60, 1, "a", 4, 60, 2), (61, 1, "a", 9, 61, 3), (60, 1, "a", 6, 70, 4)]
    save(first, 1)
    want = {(1, 60): (2, 2.0, 4.0, 6.0), (1, 120): (1, 9.0, 9.0, 9.0)}
    assert archived() == want
    save(first, 2)
    save([], 3)
    save(first[:1], 4)  # the others have expired
    assert archived() == want
    save([(61, 1, "a", 3, 99, 9), (86_400, 2, "b", 1, 99, 9)], 5)  # as many windows, and another day
    assert archived() == want | {(1, 120): (1, 3.0, 3.0, 3.0), (2, 86_400): (1, 1.0, 1.0, 1.0)}


def test_reconciliation(spark, data_root):
    base, path = f"{data_root}/sf0.001", new_run_dir(spark, "reconciled")
    jobs.backfill_store(spark, base, path)
    assert jobs.reconcile_windows(spark, base, path).count() == 0
    rows = enriched_windows(spark, base).where("timewindow between '2026-11-04 06:10:00' and '2026-11-04 06:11:00'") \
        .orderBy("timewindow", "city_id").limit(2)
    wrong = rows.withColumn("power", F.col("power") + 1).unionByName(rows.limit(1).withColumn("city_id", F.lit(-5).cast("long"))) \
        .withColumns({"written_at": F.lit(START + dt.timedelta(days=1)), "batch_id": F.lit(99).cast("long")})
    window_store.write_by_time(wrong, path)
    got = jobs.reconcile_windows(spark, base, path)
    assert sorted(r.problem for r in got.collect()) == ["differs", "differs", "unfounded"]
    assert {r.problem for r in jobs.reconcile_windows(spark, base).collect()} == {"missing"}
