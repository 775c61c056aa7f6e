"""Physical plans: filters reach the scan, scans read only needed columns, no Python evaluation,
no cross joins."""

import inspect

import pytest

from airpulse.plans import jobs
from airpulse.sources import feed
from airpulse.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_is_pushed_to_parquet(spark, sf0001):
    text = plan_text(jobs.filter_observations(spark, sf0001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_kpi_scan_reads_two_columns(spark, sf0001):
    text = plan_text(jobs.kpi_summary(spark, sf0001))
    assert "ReadSchema: struct<timestamp:timestamp,pm25:double>" in text


BATCH_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    and not name.startswith("build_observations")
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_and_no_cross_join(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_feed_times_of_rejected_readings_are_parsed_once(spark, sf0001):
    rejected = feed.rejected_feed_readings(read_table(spark, sf0001, "feed_measurement_payloads"))
    text = rejected._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json(StructField(utc") == 1
