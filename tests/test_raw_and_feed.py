"""Raw export parsing, the hourly build and live-feed parsing, on small rows built here.

All station names, payloads and readings below are made up for the tests.
"""

import datetime as dt
import json
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from airpulse.operators import enrich, livefeed, timeseries
from airpulse.sources import feed, raw_rows, weather

SH = ZoneInfo("Asia/Shanghai")
UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=SH)


def as_utc(value: dt.datetime) -> dt.datetime:
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


RAW_COLS = ["source_file", "line_no", "year", "month", "day", "hour", "station", "pm2_5", "temp", "dewp", "wspm"]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in RAW_COLS))


def test_timestamps_hour_24_bad_dates_and_missing_station(spark):
    raw = raw_frame(spark, [
        ("f", 1, "2024", "2", "30", "0", "A", "1", None, None, None),
        ("f", 2, "2024", "1", "1", "24", "A", "1", None, None, None),
        ("f", 3, "2024.0", "4.0", "1.0", "3.0", "A", "1", None, None, None),
        ("f", 4, "2024", "1", "1", "0", None, "1", None, None, None),
        ("f", 5, "2024", "1", "1", "0", "", "1", None, None, None),
        ("f", 6, "2024", "1", "1.5", "0", "A", "1", None, None, None),
        ("f", 6, "2024", "1", "1.5", "0", "A", "1", None, None, None),
    ])
    kept = raw_rows.clean_raw_readings(raw).collect()
    assert sorted(as_utc(r.timestamp) for r in kept) == [ts("2024-01-02 00:00").astimezone(UTC), ts("2024-04-01 03:00").astimezone(UTC)]
    rejected = {(r.line_no, r.reason) for r in raw_rows.rejected_raw_rows(raw).collect()}
    assert rejected == {(1, "invalid_time"), (4, "missing_station"), (5, "missing_station"), (6, "invalid_time")}
    assert raw_rows.rejected_raw_rows(raw).count() == 4


def test_measures_junk_negative_and_zero(spark):
    values = ["NA", "NaN", "x", "-1", "0", "", "-999", "12.5"]
    raw = raw_frame(spark, [("f", i, "2024", "1", "1", str(i), "A", v, "-5", None, "-0.5") for i, v in enumerate(values)])
    out = {r.timestamp: r for r in raw_rows.clean_raw_readings(raw).collect()}
    got = [out[k].pm25 for k in sorted(out)]
    assert got == [None, None, None, None, 0.0, None, None, 12.5]
    assert all(r.temp_local == -5.0 and r.wind_speed_local is None for r in out.values())


def test_missing_key_column_fails(spark):
    df = spark.createDataFrame([("2024", "1", "1", "0")], "year string, month string, day string, hour string")
    with pytest.raises(ValueError, match="station"):
        raw_rows.clean_raw_readings(df)


def readings_frame(spark, rows):
    return spark.createDataFrame(rows, "timestamp timestamp, station_id string, pm25 double")


def test_densify_per_station_span(spark):
    df = readings_frame(spark, [(ts("2025-01-01 00:00"), "A", 1.0), (ts("2025-01-01 03:00"), "A", 4.0), (ts("2025-01-01 02:00"), "B", 2.0)])
    out = timeseries.densify_hourly(df, ["pm25"]).collect()
    a = sorted((as_utc(r.timestamp), r.pm25) for r in out if r.station_id == "A")
    assert [v for _, v in a] == [1.0, None, None, 4.0]
    assert [(b - a[0][0]).total_seconds() for b, _ in a] == [0, 3600, 7200, 10800]
    assert len([r for r in out if r.station_id == "B"]) == 1


def test_densify_identical_repeats_once_conflicts_fail(spark):
    same = readings_frame(spark, [(ts("2025-01-01 00:00"), "A", 1.0), (ts("2025-01-01 00:00"), "A", 1.0), (ts("2025-01-01 01:00"), "A", None)])
    assert timeseries.densify_hourly(same, ["pm25"]).count() == 2
    dup = timeseries.duplicate_station_hours(same, ["pm25"]).collect()
    assert [(r.row_count, r.distinct_readings) for r in dup] == [(2, 1)]
    clash = readings_frame(spark, [(ts("2025-01-01 00:00"), "A", 1.0), (ts("2025-01-01 00:00"), "A", 2.0)])
    with pytest.raises(Exception, match="conflicting readings"):
        timeseries.densify_hourly(clash, ["pm25"]).collect()


def test_interpolation_limit_and_edges(spark):
    values = [None, 10.0, None, None, None, None, None, 70.0, None]
    df = readings_frame(spark, [(ts("2025-01-01 00:00") + dt.timedelta(hours=i), "A", v) for i, v in enumerate(values)])
    out = timeseries.interpolate_gaps(df, ["pm25"], chunk_hours=168)
    got = [r.pm25 for r in out.orderBy("timestamp").collect()]
    assert got == [None, 10.0, 20.0, 30.0, 40.0, None, None, 70.0, None]


def test_interpolation_across_chunks_matches_single_chunk(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for st in ("A", "B"):
        for i in range(200):
            v = None if rnd.random() < 0.35 else float(rnd.randint(0, 100))
            rows.append((ts("2025-01-01 00:00") + dt.timedelta(hours=i), st, v))
    df = readings_frame(spark, rows)
    small = {(r.station_id, r.timestamp): r.pm25 for r in timeseries.interpolate_gaps(df, ["pm25"], chunk_hours=5).collect()}
    whole = {(r.station_id, r.timestamp): r.pm25 for r in timeseries.interpolate_gaps(df, ["pm25"], chunk_hours=100_000).collect()}
    assert small.keys() == whole.keys()
    for k in whole:
        assert (small[k] is None) == (whole[k] is None)
        if whole[k] is not None:
            assert small[k] == pytest.approx(whole[k])
    known = {(st, t): v for t, st, v in [(as_utc(r[0]), r[1], r[2]) for r in rows] if v is not None}
    for (st, t), v in small.items():
        if (st, as_utc(t)) in known:
            assert v == known[(st, as_utc(t))]


def test_relative_humidity_values(spark):
    df = spark.createDataFrame([(20.0, 10.0), (20.0, 20.0), (10.0, 15.0), (-5.0, -15.0), (20.0, None)], "t double, d double")
    got = [r.humidity_local for r in enrich.derive_humidity(df.withColumnsRenamed({"t": "temp_local", "d": "dewp_local"})).collect()]
    assert got[0] == pytest.approx(52.541326, abs=1e-6)
    assert got[1] == pytest.approx(100.0) and got[2] == 100.0
    assert got[3] == pytest.approx(45.424200, abs=1e-6)
    assert got[4] is None


def test_city_weather_first_then_station(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (None, None)], "temp_api double, temp_local double")
    assert [r.temp for r in enrich.coalesce_weather(df).collect()] == [1.0, 2.0, None]


def test_unknown_station_gets_default_point(spark):
    sites = spark.createDataFrame([("A", 1.0, 2.0)], "station_id string, lat double, lon double")
    df = spark.createDataFrame([("A",), ("Zed",), ("a",)], "station_id string")
    out = {r.station_id: (r.lat, r.lon, r.registered) for r in enrich.attach_coordinates(df, sites).collect()}
    assert out == {"A": (1.0, 2.0, True), "Zed": (39.9042, 116.4074, False), "a": (39.9042, 116.4074, False)}


def weather_payload(times, temps, hums=None, winds=None):
    hourly = {"time": times, "temperature_2m": temps}
    hourly["relative_humidity_2m"] = hums if hums is not None else [50] * len(times)
    hourly["wind_speed_10m"] = winds if winds is not None else [1.0] * len(times)
    return json.dumps({"hourly": hourly})


def test_weather_payloads(spark):
    rows = [
        (1, dt.datetime(2025, 1, 2, tzinfo=UTC), weather_payload(["2025-01-01T00:00", "2025-01-01T01:00", "2025-01-01T25:00"], [1.0, None, 3.0])),
        (2, dt.datetime(2025, 1, 3, tzinfo=UTC), weather_payload(["2025-01-01T00:00", "2025-01-01T01:00", "2025-01-01T02:00"], [1.0, 2.0])),
        (3, dt.datetime(2025, 1, 4, tzinfo=UTC), json.dumps({"latitude": 1})),
        (4, dt.datetime(2025, 1, 5, tzinfo=UTC), weather_payload(["2025-01-01T01:00"], ["x"])),
    ]
    df = spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp, payload string")
    hours = weather.weather_payload_hours(df).collect()
    assert sorted((r.payload_id, r.position) for r in hours) == [(1, 0), (1, 1), (4, 0)]
    city = {as_utc(r.timestamp): (r.temp_api, r.payload_id) for r in weather.city_weather_hours(df).collect()}
    assert city[ts("2025-01-01 00:00").astimezone(UTC)] == (1.0, 1)
    assert city[ts("2025-01-01 01:00").astimezone(UTC)] == (None, 4)


def test_feed_locations_names_ids_and_directory(spark):
    listing1 = json.dumps({"results": [
        {"id": 7, "name": "", "coordinates": {"latitude": 1.0, "longitude": 2.0}},
        {"id": 0, "name": "zero"},
        {"name": "no id"},
        {"id": 8, "name": "Old name", "coordinates": None},
    ]})
    listing2 = json.dumps({"results": [{"id": 8, "name": "New name", "coordinates": {"latitude": 3.0, "longitude": 4.0}}]})
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, tzinfo=UTC), listing1), (2, dt.datetime(2025, 1, 2, tzinfo=UTC), listing2),
                                (3, dt.datetime(2025, 1, 3, tzinfo=UTC), "not json")],
                               "payload_id bigint, fetched_at timestamp, payload string")
    locs = {(r.payload_id, r.location_id): (r.station_name, r.lat) for r in feed.feed_locations(df).collect()}
    assert locs == {(1, 7): ("location_7", 1.0), (1, 8): ("Old name", None), (2, 8): ("New name", 3.0)}
    d = {r.location_id: (r.station_name, r.lat, r.lon) for r in feed.feed_location_directory(feed.feed_locations(df)).collect()}
    assert d == {7: ("location_7", 1.0, 2.0), 8: ("New name", 3.0, 4.0)}


def test_feed_fields_keep_their_json_type(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    columns = "payload_id bigint, location_id bigint, fetched_at timestamp, payload string"
    listing = json.dumps({"results": [{"id": 7, "name": 123}, {"id": "6", "name": "text id"}, {"id": 8.5, "name": "half"}, {"id": 9, "name": "123"}, {"id": True}]})
    found = feed.feed_locations(spark.createDataFrame([(1, 0, at, listing)], columns)).collect()
    assert {(r.location_id, r.station_name) for r in found} == {(7, "location_7"), (9, "123")}
    results = [{"parameter": p, "value": 1, "datetime": "2025-01-01"} for p in (7, True, None, {"a": 1}, ["x"], "7", "{PM25")]
    payloads = spark.createDataFrame([(1, 5, at, json.dumps({"results": results}))], columns)
    assert {r.parameter for r in feed.feed_measurements(payloads).collect()} == {"7", "{pm25"}
    assert {(r.result_no, r.reason) for r in feed.rejected_feed_readings(payloads).collect()} == {(i, "no_parameter") for i in range(5)}


def test_feed_measurement_parsing_and_reasons(spark):
    results = [
        {"parameter": "PM25", "value": 10, "datetime": {"utc": "2025-01-01T00:00:00Z", "local": "2025-01-01T08:00:00+08:00"}},
        {"parameter": "pm10", "value": "12.5", "datetime": "2025-01-01T08:00:00+08:00"},
        {"parameter": "no2", "value": 0, "datetime": "2025-01-01T00:00:00"},
        {"parameter": "so2", "value": -3, "date": {"utc": "2025-01-01T00:00:00Z"}},
        {"parameter": "", "value": 1, "datetime": "2025-01-01T00:00:00Z"},
        {"parameter": "co", "value": None, "datetime": "2025-01-01T00:00:00Z"},
        {"parameter": "o3", "value": 1, "datetime": "not available"},
        {"parameter": "o3", "value": "x", "datetime": "2025-01-01T00:00:00Z"},
        {"parameter": "o3", "value": 2, "datetime": {"utc": None, "local": "2025-01-01T00:00:00Z"}},
    ]
    payload = json.dumps({"results": results})
    rows = [(1, 5, dt.datetime(2025, 1, 1, 1, tzinfo=UTC), payload), (1, 5, dt.datetime(2025, 1, 1, 1, tzinfo=UTC), payload),
            (2, 5, dt.datetime(2025, 1, 1, 1, tzinfo=UTC), "not json")]
    df = spark.createDataFrame(rows, "payload_id bigint, location_id bigint, fetched_at timestamp, payload string")
    good = sorted((r.result_no, r.parameter, r.value, as_utc(r.timestamp)) for r in feed.feed_measurements(df).collect())
    midnight = dt.datetime(2025, 1, 1, tzinfo=UTC)
    assert good == [(0, "pm25", 10.0, midnight), (1, "pm10", 12.5, midnight), (2, "no2", 0.0, midnight),
                    (3, "so2", -3.0, midnight), (8, "o3", 2.0, midnight)]
    bad = sorted((r.result_no, r.reason) for r in feed.rejected_feed_readings(df).collect())
    assert bad == [(4, "no_parameter"), (5, "no_value"), (6, "bad_time"), (7, "bad_value")]


def wide_rows(spark, rows):
    return spark.createDataFrame(rows, "timestamp timestamp, station_id string, lat double, lon double, parameter string, value double")


def test_pivot_means_and_null_keys(spark):
    t = ts("2025-01-01 00:00")
    located = wide_rows(spark, [(t, "A", 1.0, 2.0, "pm25", 10.0), (t, "A", 1.0, 2.0, "pm25", 30.0), (t, "B", None, 2.0, "pm25", 5.0),
                                (t, "A", 1.0, 2.0, "wind", 3.0)])
    out = livefeed.pivot_measurements(located).collect()
    assert len(out) == 1 and out[0].pm25 == 20.0 and out[0].pm10 is None


def test_coverage_and_status(spark):
    base = ts("2025-01-01 00:00")
    wide = spark.createDataFrame([(base + dt.timedelta(hours=h), "A", 1.0, 1.0, 1.0) for h in range(3)],
                                 "timestamp timestamp, station_id string, lat double, lon double, pm25 double")
    cov = livefeed.station_hour_coverage(wide, hours=5).collect()[0]
    assert (cov.observed_station_hours, cov.stations, cov.coverage) == (3, 1, 0.6)
    st = livefeed.feed_status(wide, hours=5).collect()[0]
    assert st.success and st.message == "Realtime coverage 60% is sufficient."
    st = livefeed.feed_status(wide, hours=24).collect()[0]
    assert not st.success and st.message == "Realtime coverage 12% is below threshold 60%."
    empty = livefeed.feed_status(wide.where("false")).collect()[0]
    assert (empty.success, empty.coverage, empty.message) == (False, 0.0, "OpenAQ returned no recent rows for this city.")


def test_metric_frame_coverage_gate(spark):
    rows = [(ts("2025-01-01 00:00") + dt.timedelta(hours=h), s, 1.0, 1.0, 1.0) for h in range(3) for s in ("A", "B")]
    wide = spark.createDataFrame(rows, "timestamp timestamp, station_id string, lat double, lon double, pm25 double")
    st = livefeed.feed_status(wide).collect()[0]
    assert st.coverage == 0.125 and not st.success and "12%" in st.message


def test_live_or_fallback_picks_one_side(spark):
    base = ts("2025-01-01 00:00")
    wide = spark.createDataFrame([(base + dt.timedelta(hours=h), "A", 1.0, 1.0, 5.0) for h in range(25)],
                                 "timestamp timestamp, station_id string, lat double, lon double, pm25 double")
    history = spark.createDataFrame([(base, "H", 0.0, 0.0, float("nan"), 3.0)],
                                    "timestamp timestamp, station_id string, lat double, lon double, pm25 double, temp double")
    status, rows = livefeed.live_or_fallback(wide, history)
    assert {r.source for r in rows.collect()} == {"live"} and rows.count() == 25
    status, rows = livefeed.live_or_fallback(wide.where("station_id = 'none'"), history)
    got = rows.collect()
    assert [(r.source, r.pm25, r.temp) for r in got] == [("history", None, 3.0)]
    view = livefeed.realtime_monitor_view(status, rows).collect()
    assert view[0].position == 1 and view[0].message.startswith("OpenAQ")


def test_hourly_coverage_windows(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    wide = spark.createDataFrame([(base, "A", 1.0, 1.0, 1.0), (base + dt.timedelta(hours=1, minutes=30), "B", 1.0, 1.0, 1.0)],
                                 "timestamp timestamp, station_id string, lat double, lon double, pm25 double")
    out = {as_utc(r.window_start): (r.observed_station_hours, r.stations) for r in livefeed.hourly_coverage_windows(wide).collect()}
    assert len(out) == 25
    assert out[base] == (2, 2)
    assert out[base - dt.timedelta(hours=23)] == (1, 1)
    assert out[base + dt.timedelta(hours=1)] == (1, 1)


def test_feed_landing_delay_matches_brute_force(spark):
    import statistics

    from airpulse.operators import quality

    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows, delays = [], {1: [], 2: []}
    for i in range(101):
        for loc, step in ((1, 7), (2, 90)):
            d = (i * step) % 3000
            rows.append((loc, base + dt.timedelta(hours=i), base + dt.timedelta(hours=i, minutes=d)))
            delays[loc].append(float(d))
    df = spark.createDataFrame(rows, "location_id bigint, timestamp timestamp, fetched_at timestamp")
    out = {r.location_id: r for r in quality.feed_landing_delay(df).collect()}
    for loc, ds in delays.items():
        r = out[loc]
        assert r.readings == len(ds) and r.max_delay_minutes == max(ds)
        assert r.late_readings == sum(1 for d in ds if d > 1440)
        ranked = sorted(ds)
        assert r.p50_delay_minutes in ds and abs(ranked.index(r.p50_delay_minutes) - 50) <= 1
        assert r.p50_delay_minutes == pytest.approx(statistics.median(ds), abs=max(ds) * 0.02 + 1)


def test_station_data_completeness(spark):
    from airpulse.operators import quality

    sh = ZoneInfo("Asia/Shanghai")
    rows = [(dt.datetime(2025, 1, 1, h, tzinfo=sh), "A", float(h) if h % 2 else None, float("nan")) for h in range(4)]
    df = spark.createDataFrame(rows, "timestamp timestamp, station_id string, pm25 double, pm10 double")
    out = {r.pollutant: (r.hours, r.valued_hours, r.completeness) for r in quality.station_data_completeness(df, ["pm25", "pm10"]).collect()}
    assert out == {"pm25": (4, 2, 0.5), "pm10": (4, 0, 0.0)}


def test_station_csv_headers_aligned_by_name(spark):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Two made-up exports: columns in different orders, the second without O3.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("No,year,month,day,hour,PM2.5,PM10,SO2,NO2,CO,O3,TEMP,PRES,DEWP,RAIN,wd,WSPM,station\n")
        f.write("1,2024,1,1,0,10,20,3,4,500,60,1.5,1000,-2,0,N,1.1,Alpha\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("station,WSPM,DEWP,TEMP,CO,NO2,SO2,PM10,PM2.5,hour,day,month,year\n")
        f.write("Beta,2.2,-3,2.5,600,5,4,30,NA,1,1,1,2024\n")
    raw = raw_rows.read_station_csv(spark, [os.path.join(folder, "a.csv"), os.path.join(folder, "b.csv")])
    out = {r.station_id: r for r in raw_rows.clean_raw_readings(raw).collect()}
    assert out["Alpha"].pm25 == 10.0 and out["Alpha"].o3 == 60.0 and out["Alpha"].wind_speed_local == 1.1
    assert out["Beta"].pm25 is None and out["Beta"].o3 is None and out["Beta"].pm10 == 30.0
    assert out["Beta"].temp_local == 2.5 and out["Beta"].dewp_local == -3.0
    assert as_utc(out["Beta"].timestamp) == ts("2024-01-01 01:00").astimezone(UTC)


def test_stepwise_raw_cleaning(spark):
    raw = raw_frame(spark, [
        ("f", 1, "2024", "1", "1", "24", "A", "-1", "-5", "-6", "2"),
        ("f", 2, "2024", "2", "30", "0", "A", "3", None, None, None),
    ])
    timed = raw_rows.assemble_timestamp(raw)
    assert timed.count() == 1
    typed = raw_rows.mask_negative_readings(raw_rows.coerce_measures(timed))
    row = typed.collect()[0]
    assert (row.pm25, row.temp_local, row.dewp_local, row.wind_speed_local) == (None, -5.0, -6.0, 2.0)


def test_only_decimal_text_is_a_number(spark):
    from airpulse.functions.exprs import finite_number

    text = ["5d", "5f", "0x1p3", "NaN", "Infinity", "1e999", "", " 4.5 ", "-.5", "1e3", "7."]
    rows = spark.createDataFrame([(t,) for t in text], "t string").select(finite_number("t")).collect()
    assert [r[0] for r in rows] == [None] * 7 + [4.5, -0.5, 1000.0, 7.0]


def test_date_alone_is_midnight_utc(spark):
    from airpulse.sources.feed import parse_instant

    row = spark.createDataFrame([("2025-04-01",)], "t string").select(F.unix_seconds(parse_instant(F.col("t")))).first()
    assert row[0] == 1743465600


def test_station_csv_names_with_spaces_and_missing_key_columns(spark, tmp_path):
    from airpulse.sources.raw_rows import read_station_csv

    good, bad = tmp_path / "north gate.csv", tmp_path / "bad.csv"
    good.write_text("No,year,month,day,hour,PM2.5,station\n1,2025,1,2,3,4.5,North\n")
    bad.write_text("No,year,month,day,hour,PM2.5\n1,2025,1,2,3,4.5\n")
    row = read_station_csv(spark, str(good)).first()
    assert (row.station, row.pm2_5, row.source_file) == ("North", "4.5", "north gate.csv")
    assert row.line_no == 2
    with pytest.raises(ValueError, match="bad.csv"):
        read_station_csv(spark, [str(good), str(bad)])


def test_damaged_stream_table_raises(spark, tmp_path):
    from airpulse.streaming.sinks import read_appended

    assert read_appended(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "part-0.parquet").write_bytes(b"not a table at all")
    with pytest.raises(Exception):
        read_appended(spark, str(tmp_path / "t"), "a int").count()


def test_feed_times_need_a_date_but_no_seconds(spark):
    from airpulse.sources.feed import parse_instant

    times = ["2025-04-01T05:30", "2025-04-01T05:30+08:00", "2025-04-01 05:30:15.5Z", "2025-04-01T05:30:00+0800", "T10:00:00", "10:00", "2025-13-01T00:00", "not available", ""]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.unix_millis(parse_instant(F.col("t")))).collect()
    noon = 1743485400000  # 05:30 UTC
    assert [r[0] for r in rows] == [noon, noon - 8 * 3600_000, noon + 15500, noon - 8 * 3600_000] + [None] * 5


def test_payloads_with_text_after_the_json_give_no_rows(spark):
    from airpulse.sources import feed, weather

    reading = '{"results": [{"parameter": "pm25", "value": 4, "datetime": "2025-04-01T05:30"}]}'
    listing = '{"results": [{"id": 7, "name": "A", "coordinates": {"latitude": 1.0, "longitude": 2.0}}]}'
    hours = '{"hourly": {"time": ["2025-04-01T05:00"], "temperature_2m": [1], "relative_humidity_2m": [2], "wind_speed_10m": [3]}}'
    for parse, payload in ((feed.feed_measurements, reading), (feed.feed_locations, listing), (weather.weather_payload_hours, hours)):
        rows = [(1, 7, payload), (2, 7, payload + " <html>"), (3, 7, payload[:-1]), (4, 7, None), (5, 7, "")]
        df = spark.createDataFrame(rows, "payload_id bigint, location_id bigint, payload string").withColumn("fetched_at", F.current_timestamp())
        assert [r.payload_id for r in parse(df).collect()] == [1]


def test_each_raw_text_is_parsed_once(spark):
    texts = ", ".join(f"{c} string" for c in raw_rows.RAW_TEXT_COLUMNS)
    raw = spark.createDataFrame([], f"source_file string, line_no bigint, {texts}, landed_at timestamp")
    for job in (raw_rows.clean_raw_readings, raw_rows.rejected_raw_rows):
        plan = job(raw, "Asia/Shanghai")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("try_cast(hour#") == 1 and plan.count("make_timestamp(") == 1
