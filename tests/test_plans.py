"""Physical plans: filters reach the scan, work stays in the JVM."""

import pytest

from gridpulse.operators import lookups, store, windows
from gridpulse.plans import analytics, lookups as lookup_jobs, readings, store as store_jobs
from gridpulse.sources.tables import read_cities, read_power_windows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_filter_reaches_parquet_scan(spark, data_root):
    writes = read_power_windows(spark, f"{data_root}/sf0.001")
    plan = plan_text(lookups.city_history(writes, 47178729, 60, "2026-11-04 06:00:00"))
    assert "PushedFilters" in plan and "EqualTo(city_id,47178729)" in plan
    assert "LessThanOrEqual(written_at" in plan


@pytest.mark.parametrize("job", [readings.sliding_power, readings.decode_readings, readings.late_readings,
                                 lookup_jobs.latest_snapshot, analytics.moving_average_power,
                                 lookup_jobs.export_snapshot_documents])
def test_no_python_evaluation(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(lookup_jobs.recent_history_all(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<timewindow:timestamp,city_id:bigint,power:double,written_at:timestamp,batch_id:bigint>" in plan \
        or "name:string" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_newest_rows_are_cut_before_the_shuffle(spark, data_root):
    plan = plan_text(lookup_jobs.recent_history_all(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_window_sums_combine_map_side(spark, data_root):
    plan = plan_text(readings.sliding_power(spark, f"{data_root}/sf0.001"))
    assert plan.count("partial_sum") >= 2
    assert "SortAggregate" not in plan


def test_windows_are_not_shuffled(spark):
    sums = spark.createDataFrame([(1, 5, 2.0)], "city_id long, slot long, v double")
    plan = plan_text(windows.window_sums(sums, "city_id", 15))
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_backfilled_windows_are_not_shuffled(spark, data_root):
    base = f"{data_root}/sf0.001"
    made = store.backfill_rows(readings.decode_readings(spark, base), read_cities(spark, base), read_power_windows(spark, base))
    plan = plan_text(made)
    assert "Exchange" not in plan[:plan.index("Generate explode")].replace("BroadcastExchange", "")


def test_reconciled_windows_are_not_shuffled(spark, data_root):
    plan = plan_text(store_jobs.reconcile_windows(spark, f"{data_root}/sf0.001"))
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning(timewindow")


def test_forecasts_shuffle_only_the_newest_rows(spark, data_root):
    plan = plan_text(analytics.forecast_city_power(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
