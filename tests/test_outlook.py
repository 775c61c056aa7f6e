"""Air quality index, ranking changes, weather adjustment, forecast and feed agreement on small invented tables."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airpulse.operators import agreement, outlook

OBSERVATIONS = "timestamp timestamp, station_id string, lat double, lon double, pm25 double, pm10 double, no2 double, so2 double, co double, o3 double, temp double, humidity double, wind_speed double"
MIDNIGHT = dt.datetime(2025, 3, 31, 16, tzinfo=dt.timezone.utc)  # of 1 April in Shanghai


def observations(spark, rows):
    """Rows of (station, hour after midnight, values by name)."""
    names = [c.split()[0] for c in OBSERVATIONS.split(", ")]
    return spark.createDataFrame([tuple({"timestamp": MIDNIGHT + dt.timedelta(hours=h), "station_id": s, "lat": 40.0, "lon": 116.0, **v}.get(n) for n in names) for s, h, v in rows], OBSERVATIONS)


def test_index_at_and_between_all_breakpoints(spark):
    for pollutant, levels in outlook.CONCENTRATIONS.items():
        points = [(float(x), float(y)) for x, y in zip(levels, outlook.INDEX)]
        points += [((a + b) / 2, (i + j) / 2) for (a, i), (b, j) in zip(points, points[1:])] + [(levels[-1] * 3.0, points[-1][1]), (None, None)]
        got = spark.createDataFrame(points, "x double, y double").select(outlook.air_quality_index(F.col("x"), pollutant), "y").collect()
        assert all(a == b if b is None else math.isclose(a, b) for a, b in got)


def test_index_days_ties_missing_values_and_limits(spark):
    rows = [("A", 0, {"pm25": 75.0, "pm10": 150.0}), ("A", 1, {"pm25": math.nan, "o3": -1.0}), ("A", 24, {"no2": 200.0000001}), ("B", 0, {"pm25": None}), ("B", 25, {"so2": 9000.0, "co": 3.0})]
    got = {(r.station_id, r.day.day): (r.peak_index, r.pollutant, r.hours_over) for r in outlook.air_quality_index_days(observations(spark, rows)).collect()}
    assert got.keys() == {("A", 1), ("A", 2), ("B", 2)}
    assert got["A", 1] == (100.0, "pm25", 0) and got["B", 2] == (200.0, "so2", 1)
    assert got["A", 2][1:] == ("no2", 1) and got["A", 2][0] == pytest.approx(100)


def test_ranking_changes_span_missing_days(spark):
    rows = [("A", 0, {"pm25": 50.0}), ("B", 0, {"pm25": 40.0}), ("A", 48, {"pm25": 30.0}), ("B", 48, {"pm25": 60.0}), ("C", 48, {"pm25": 30.0000000001})]
    got = {(r.station_id, r.day.day): (r["rank"], r.previous_day and r.previous_day.day, r.previous_rank, r.rank_change) for r in outlook.station_ranking_changes(observations(spark, rows)).collect()}
    assert got == {("A", 1): (1, None, None, None), ("B", 1): (2, None, None, None), ("B", 3): (1, 1, 2, 1), ("A", 3): (2, 1, 1, -1), ("C", 3): (3, None, None, None)}


def test_weather_adjustment_equals_numpy(spark):
    rng = random.Random(1)
    weather = lambda: {"temp": rng.gauss(10, 5), "humidity": rng.uniform(20, 90), "wind_speed": rng.expovariate(0.5)}
    rows = []
    for h in range(60):
        w = weather()
        rows.append(("A", h, {"pm25": 50 - 2 * w["temp"] + 0.3 * w["humidity"] + rng.gauss(0, 5), **w}))
        rows.append(("collinear", h, {"pm25": rng.random(), **w, "humidity": 32 + 1.8 * w["temp"]}))
        rows.append(("constant", h, {"pm25": rng.random(), **w, "wind_speed": 0.1}))
    rows += [("few", h, {"pm25": 1.0, **weather()}) for h in range(3)] + [("A", 70, {"pm25": 5.0, "temp": math.nan, "humidity": 1.0, "wind_speed": 1.0})]
    got = {(r.station_id, r.day.day): r for r in outlook.weather_adjusted_daily_means(observations(spark, rows)).collect()}
    mine = [(h // 24 + 1, v["pm25"], 1.0, v["temp"], v["humidity"], v["wind_speed"]) for s, h, v in rows if s == "A" and h < 60]
    table = np.array(mine)
    fitted = table[:, 2:] @ np.linalg.lstsq(table[:, 2:], table[:, 1], rcond=None)[0]
    for day in (1, 2, 3):
        at = table[:, 0] == day
        row = got["A", day]
        assert row.hours == at.sum()
        assert (row.pm25, row.expected) == (pytest.approx(table[at, 1].mean()), pytest.approx(fitted[at].mean()))
        assert row.adjusted == pytest.approx(row.pm25 - row.expected + table[:, 1].mean())
    assert all(r.expected is None and r.adjusted is None for (s, _), r in got.items() if s != "A")


def test_forecast_sees_no_later_rows_and_beats_the_day_before(spark):
    rng = random.Random(2)
    level, rows = {"A": 40.0, "B": 80.0}, []
    for h in range(40 * 24):
        for s in level:
            level[s] += 0.02 * (60 - level[s]) + rng.gauss(0, 2)
            rows.append((s, h, {"pm25": max(level[s] + rng.gauss(0, 15), 0.0)}))
    rows.append(("old", 0, {"pm25": 1.0}))
    df = observations(spark, rows)
    whole = {(r.station_id, r.timestamp): r for r in outlook.forecast_next_day(df).collect()}
    assert len(whole) == 2 * 8 * 24 and all(r.forecast >= 0 for r in whole.values())
    known = [r for r in whole.values() if r.actual is not None and r.baseline is not None]
    assert sum(abs(r.forecast - r.actual) for r in known) < sum(abs(r.baseline - r.actual) for r in known)
    shorter = outlook.forecast_next_day(df.where(F.col("timestamp") < F.lit(MIDNIGHT + dt.timedelta(days=37)))).collect()
    same = [r for r in shorter if (r.station_id, r.timestamp) in whole]
    assert len(same) == 2 * 5 * 24
    assert all(r.forecast == pytest.approx(whole[r.station_id, r.timestamp].forecast) for r in same)
    assert outlook.forecast_next_day(df.limit(0)).isEmpty()


def test_nearest_stations_equal_brute_force(spark):
    rng = random.Random(3)
    place = lambda: (rng.choice([90.0, -90.0, rng.uniform(-90, 90), 40 + rng.random()]), rng.choice([180.0, -180.0, rng.uniform(-180, 180), 116 + rng.random()]))
    stations = [(f"s{i}", *place()) for i in range(60)] + [("twin b", 39.9, 116.4), ("twin a", 39.9, 116.4), ("nowhere", None, 1.0)]
    locations = [(i, *place()) for i in range(80)] + [(100, 39.91, 116.41), (101, None, None)]
    got = {r.location_id: r for r in agreement.nearest_stations(spark.createDataFrame(locations, "location_id int, lat double, lon double"), spark.createDataFrame(stations, "station_id string, lat double, lon double")).collect()}

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))

    assert len(got) == 81 and got[100].nearest_station == "twin a"
    for i, lat, lon in locations[:-1]:
        distances = {s: km(lat, lon, a, b) for s, a, b in stations[:-1]}
        assert got[i].distance_km == pytest.approx(min(distances.values()), abs=1e-6)
        assert distances[got[i].nearest_station] == pytest.approx(min(distances.values()), abs=1e-6)


def test_feed_agreement_compares_shared_hours(spark):
    obs = observations(spark, [("N", h, {"pm25": v, "no2": 5.0}) for h, v in enumerate((10.0, 20.0, math.nan, 40.0))])
    at = lambda h, m=0: MIDNIGHT + dt.timedelta(hours=h, minutes=m)
    readings = [(1, at(0), "pm25", 10.0), (1, at(0, 30), "pm25", 14.0), (1, at(1), "pm25", 22.0), (1, at(1), "pm25", -1.0), (1, at(2), "pm25", 9.0), (1, at(3), "co", 1.0), (1, at(3), "no2", 3.0), (2, at(0), "pm25", 1.0)]
    directory = spark.createDataFrame([(1, 40.1, 116.0), (2, None, None)], "location_id bigint, lat double, lon double")
    got = {r.pollutant: r for r in agreement.feed_station_agreement(spark.createDataFrame(readings, "location_id bigint, timestamp timestamp, parameter string, value double"), directory, obs).collect()}
    assert got.keys() == {"pm25", "no2"} and got["no2"].correlation is None
    assert (got["pm25"].hours, got["pm25"].feed_mean, got["pm25"].station_mean) == (2, 17.0, 15.0) and got["pm25"].correlation == pytest.approx(1)
