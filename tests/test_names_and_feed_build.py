"""Spellings of station names, and the observation table from feed readings.  All rows are made up."""

import datetime as dt

import pytest

from airpulse import config
from airpulse.operators.spellings import station_name_matches
from airpulse.plans.feed_build import run_feed_build

HOUR = lambda h, m=0: dt.datetime(2025, 1, 1 + h // 24, h % 24, m, tzinfo=dt.timezone.utc)


def test_spellings_find_their_station(spark):
    rows = [
        ("North Gate", 0, 1.0), ("north  gate", 0, 1.0), ("north  gate", 1, 2.0), ("NORTH\u00a0GATE ", 0, 3.0),
        ("Old Mill", 0, 5.0), ("old mill", 0, 5.0), ("old mill", 0, 5.0), ("old mill", 1, None), ("OLD MILL", 2, 1.0),
        ("twin", 0, 1.0), ("TWIN", 1, 1.0), ("Twin", 1, 2.0),
    ]
    readings = spark.createDataFrame([(s, HOUR(h), *[v] * 9) for s, h, v in rows], "station_id string, timestamp timestamp, " + ", ".join(f"{m} double" for m in config.RAW_MEASURES))
    sites = spark.createDataFrame([("North Gate",), ("Twin",), ("tWin",), (None,)], "site_name string")
    got = {r.station_id: tuple(r)[1:] for r in station_name_matches(readings, sites).collect()}
    assert got == {
        "North Gate": ("North Gate", True, 1, 1), "north  gate": ("North Gate", True, 2, 1), "NORTH\u00a0GATE ": ("North Gate", True, 1, 1),
        "Old Mill": ("old mill", False, 1, 0), "old mill": ("old mill", False, 2, 0), "OLD MILL": ("old mill", False, 1, 0),
        "Twin": ("Twin", True, 1, 0), "TWIN": ("TWIN", False, 1, 0), "twin": ("TWIN", False, 1, 0),
    }
    assert station_name_matches(readings.limit(0), sites).count() == 0


def test_observations_from_feed_readings(spark, tmp_path):
    rows = [
        (7, HOUR(0), "A", 1.0, 2.0, "pm25", 10.0), (3, HOUR(0), "A", 5.0, 6.0, "pm25", 20.0), (7, HOUR(0, 30), "A", 1.0, 2.0, "pm25", 35.0),
        (7, HOUR(2), "A", 1.0, 2.0, "pm25", 5.0), (7, HOUR(2), "A", 1.0, 2.0, "pm10", -1.0), (7, HOUR(2), "A", 1.0, 2.0, "temperature", -4.0),
        (7, HOUR(0), "A", 1.0, 2.0, "relativehumidity", 50.0), (9, HOUR(5), "A", None, 2.0, "pm25", 1.0), (8, HOUR(1), "B", 0.0, 0.0, "um003", 1.0),
    ]
    located = spark.createDataFrame(rows, "location_id bigint, timestamp timestamp, station_id string, lat double, lon double, parameter string, value double")
    weather = spark.createDataFrame([(HOUR(2), None, 70.0, 3.0)], "timestamp timestamp, temp_api double, humidity_api double, wind_speed_api double")
    for _ in range(2):  # the second run replaces the table
        got = run_feed_build(spark, located, str(tmp_path / "table"), weather).orderBy("timestamp").collect()
    assert [(r.station_id, r.lat, r.lon) for r in got] == [("A", 5.0, 6.0)] * 3
    assert [r.pm25 for r in got] == pytest.approx([25.0, 15.0, 5.0])
    assert [(r.temp, r.humidity, r.wind_speed, r.pm10) for r in got] == [(None, 50.0, None, None), (None, None, None, None), (-4.0, 70.0, 3.0, None)]
    assert got[0].pm25_viz == pytest.approx(24.8) and got[2].pm25_viz == pytest.approx(5.2)
