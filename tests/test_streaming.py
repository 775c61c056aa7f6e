"""Streaming jobs against their batch twins, with a stop and restart from the checkpoint.

Rows and payloads are made up for the tests.
"""

import datetime as dt
import json
import tempfile

import random

import pytest
from pyspark.sql import functions as F
from airpulse.sources import raw_rows
from airpulse.sources.raw_rows import RAW_SCHEMA
from airpulse.streaming import observation_stream, raw_stream

UTC = dt.timezone.utc


def raw_batch(spark, lines, landed):
    rows = []
    for file, no, hour, station, pm in lines:
        rows.append((file, no, "2025", "1", "1", hour, pm, None, None, None, None, None, "1", None, "0", None, None, "1", station, landed))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_raw_stream_restart_loses_and_repeats_nothing(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, quar, ckpt = (f"{run}/{p}" for p in ("landing", "readings", "quarantine", "checkpoint"))
    t0 = dt.datetime(2025, 1, 2, tzinfo=UTC)
    first = raw_batch(spark, [("a.csv", 1, "0", "A", "10"), ("a.csv", 2, "1", "A", "x"), ("a.csv", 3, "2", None, "5")], t0)
    first.unionByName(first).coalesce(1).write.mode("append").parquet(landing)
    raw_stream.start_raw_readings_stream(spark, landing, out, quar, ckpt, max_files_per_trigger=1).awaitTermination()
    assert raw_stream.read_raw_readings(spark, out).count() == 2

    second = raw_batch(spark, [("b.csv", 1, "3", "B", "7"), ("b.csv", 2, "99.5", "B", "7")], t0 + dt.timedelta(days=1))
    second.coalesce(1).write.mode("append").parquet(landing)
    # Landing the first file again within the watermark adds nothing.
    first.coalesce(1).write.mode("append").parquet(landing)
    raw_stream.start_raw_readings_stream(spark, landing, out, quar, ckpt, max_files_per_trigger=1).awaitTermination()

    every = first.unionByName(second)
    expected = raw_rows.kept_raw_lines(every).select("source_file", "line_no", "timestamp", "pm25").collect()
    got = raw_stream.read_raw_readings(spark, out).select("source_file", "line_no", "timestamp", "pm25").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    q = sorted(map(tuple, raw_stream.read_raw_quarantine(spark, quar).collect()))
    assert q == [("a.csv", 3, "missing_station"), ("b.csv", 2, "invalid_time")]


def payload_rows(pid, loc, fetched, results):
    return (pid, loc, fetched, json.dumps({"results": results}))


def test_lines_of_one_landing_file_are_parsed_by_several_tasks(spark):
    lines = [("a.csv", n, str(n % 24), "A", "1") for n in range(200)]
    one = raw_batch(spark, lines, dt.datetime(2025, 1, 2, tzinfo=UTC)).coalesce(1)
    assert raw_stream.parsed_lines(one).select(F.spark_partition_id()).distinct().count() > 1


def test_a_late_file_rewrites_only_the_hours_of_its_station(spark):
    run, t0 = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.datetime(2025, 1, 2, tzinfo=UTC)
    sites = spark.createDataFrame([("S0", 1.0, 2.0)], "site_name string, lat double, lon double")
    first = [(f"s{n}.csv", h, str(h), f"S{n}", "5") for n in range(12) for h in (1, 2, 4)]
    for landed in (first, [("late.csv", 1, "3", "S0", "9")]):
        raw_batch(spark, landed, t0).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        observation_stream.start_observation_stream(spark, f"{run}/landing", f"{run}/tables", f"{run}/checkpoint", sites).awaitTermination()
    written = spark.read.parquet(f"{run}/tables/observations/batch_id=1")
    assert {r.station_id for r in written.select("station_id").distinct().collect()} == {"S0"}
    table = observation_stream.read_observation_table(spark, f"{run}/tables")
    assert table.count() == 48 and [r.pm25 for r in table.where("station_id = 'S0'").orderBy("timestamp").collect()] == [5.0, 5.0, 9.0, 5.0]
