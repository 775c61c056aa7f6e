"""Operators over the observation table, on small rows built here (times are Asia/Shanghai)."""

import datetime as dt
import math
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from airpulse.operators import episodes, kpis, selection, snapshots, stats, timeseries

SH = ZoneInfo("Asia/Shanghai")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=SH)


def utc_naive(value: dt.datetime) -> dt.datetime:
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def snapshot_frame(spark):
    """Three stations at two instants, two hours apart."""
    values = {"Harbour": (12.0, 44.0), "Mill": (31.0, 17.0), "Park": (20.0, 26.0)}
    rows = [
        (ts(f"2025-06-03 {hour}:00"), name, 31.2 + k / 50, 121.5, pair[i])
        for k, (name, pair) in enumerate(values.items())
        for i, hour in enumerate(("08", "10"))
    ]
    return spark.createDataFrame(rows, "timestamp timestamp, station_id string, lat double, lon double, pm25 double")


#: hour, station, pm25, pm10, temp, humidity, wind_speed
METRICS = [
    (5, "Dock", 18, 33, 21.5, 70, 3.2),
    (5, "Hill", 42, 61, 19.0, 74, 1.1),
    (6, "Dock", 27, 40, 22.0, 66, 2.9),
    (6, "Hill", 9, 15, 20.5, 81, 4.0),
    (7, "Dock", 63, 90, 24.0, 58, 0.8),
    (7, "Hill", 35, 52, 22.5, 63, 1.9),
]


@pytest.fixture(scope="module")
def metric_frame(spark):
    rows = [(ts(f"2025-09-14 0{hour}:00"), *rest) for hour, *rest in METRICS]
    schema = "timestamp timestamp, station_id string, pm25 bigint, pm10 bigint, temp double, humidity bigint, wind_speed double"
    return spark.createDataFrame(rows, schema)


def test_filter_by_local_day_station_and_measure(snapshot_frame):
    out = selection.filter_observations(snapshot_frame, ("2025-06-03", "2025-06-03"), ["Harbour"], ["pm25"])
    assert sorted(r.pm25 for r in out.collect()) == [12.0, 44.0]


def test_filter_keeps_whole_end_day_but_not_a_later_fraction(spark):
    rows = [(ts("2025-01-02 23:59:59"), "A", 1.0), (ts("2025-01-02 23:59:59.500000"), "A", 2.0), (ts("2025-01-03 00:00"), "A", 3.0)]
    df = spark.createDataFrame(rows, "timestamp timestamp, station_id string, pm25 double")
    out = selection.filter_date_range(df, ("2025-01-01", "2025-01-02"))
    assert [r.pm25 for r in out.collect()] == [1.0]


def test_empty_station_list_keeps_all(snapshot_frame):
    assert selection.filter_stations(snapshot_frame, []).count() == 6


def test_nearest_snapshot_tie_goes_to_earlier(snapshot_frame):
    out = snapshots.nearest_snapshot(snapshot_frame, "pm25", "2025-06-03T09:00:00").collect()
    assert sorted((r.station_id, r.pm25) for r in out) == [("Harbour", 12.0), ("Mill", 31.0), ("Park", 20.0)]


def test_playback_frames_repeat_last_instant(snapshot_frame):
    out = snapshots.playback_frames(snapshot_frame, "pm25", "2025-06-03T08:00:00", 4).collect()
    chosen = sorted({(r.frame_no, utc_naive(r.timestamp.replace(tzinfo=dt.timezone.utc))) for r in out})
    assert [c[0] for c in chosen] == [0, 1, 2, 3]
    assert [c[1] for c in chosen] == [
        utc_naive(ts("2025-06-03 08:00")),
        utc_naive(ts("2025-06-03 08:00")),
        utc_naive(ts("2025-06-03 10:00")),
        utc_naive(ts("2025-06-03 10:00")),
    ]
    assert len(out) == 12


def test_kpi_summary_expected_values(metric_frame):
    row = kpis.kpi_summary(metric_frame, "pm25", {"pm25": 25}).collect()[0]
    assert row.latest_mean == pytest.approx(49)
    assert row.rolling_24h_mean == pytest.approx(194 / 6)
    assert row.exceed_hours == 4
    assert row.station_spread == pytest.approx(28)


def test_kpi_summary_empty_or_absent(spark, metric_frame):
    for df, pol in ((metric_frame.where("false"), "pm25"), (metric_frame, "o3")):
        row = kpis.kpi_summary(df, pol).collect()[0]
        assert (row.latest_mean, row.rolling_24h_mean, row.exceed_hours, row.station_spread) == (None, None, 0, None)


def test_kpi_unlisted_pollutant_never_exceeds(metric_frame):
    assert kpis.kpi_summary(metric_frame, "pm10", {"pm25": 1}).collect()[0].exceed_hours == 0


def test_trailing_mean_covers_25_hourly_stamps(spark):
    rows = [(ts("2025-01-01 00:00") + dt.timedelta(hours=h), "A", float(h)) for h in range(26)]
    df = spark.createDataFrame(rows, "timestamp timestamp, station_id string, pm25 double")
    assert kpis.kpi_summary(df, "pm25").collect()[0].rolling_24h_mean == pytest.approx(13)


def test_exceedance_is_strict(spark):
    df = spark.createDataFrame([(ts("2025-01-01 00:00"), "A", 75.0), (ts("2025-01-01 01:00"), "A", 75.1), (ts("2025-01-01 02:00"), "A", None)],
                               "timestamp timestamp, station_id string, pm25 double")
    assert kpis.kpi_summary(df, "pm25").collect()[0].exceed_hours == 1
    by_station = {r.pollutant: r for r in kpis.exceedance_hours_by_station(df).collect()}
    assert (by_station["pm25"].valued_hours, by_station["pm25"].exceed_hours) == (2, 1)
    assert (by_station["o3"].valued_hours, by_station["o3"].exceed_hours) == (0, 0)


def test_correlation_expected_values(metric_frame):
    m = {(r.var_x, r.var_y): r.r for r in stats.correlation_matrix(metric_frame, ["pm25", "pm10", "temp", "humidity", "wind_speed"]).collect()}
    want = np.corrcoef([row[2:] for row in METRICS], rowvar=False)
    names = ["pm25", "pm10", "temp", "humidity", "wind_speed"]
    assert all(m[(x, y)] == pytest.approx(want[i, j]) for i, x in enumerate(names) for j, y in enumerate(names))
    assert all(m[(x, y)] == m[(y, x)] for x, y in m)
    assert len(m) == 25


def test_correlation_pairwise_rows_and_constant_column(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (3.0, 6.0, 5.0), (None, 99.0, 5.0), (50.0, None, 5.0)], "x double, y double, c double"
    )
    m = {(r.var_x, r.var_y): (r.r, r.pairs) for r in stats.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert m[("x", "y")][0] == pytest.approx(0.755929, abs=1e-6)
    assert m[("x", "y")][1] == 3
    assert m[("c", "c")][0] is None and m[("x", "c")][0] is None


def test_linear_fit_and_constant_x(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 6.0), (None, 99.0), (50.0, None)], "temp double, pm25 double")
    row = stats.linear_fit(df).collect()[0]
    assert (row.pairs, row.x_min, row.x_max) == (3, 1.0, 3.0)
    assert row.slope == pytest.approx(2.0) and row.intercept == pytest.approx(-1.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "temp double, pm25 double")
    row = stats.linear_fit(const).collect()[0]
    assert row.slope is None and row.intercept is None
    assert stats.fit_line(const).count() == 0


def test_fit_line_points_span_both_ends(metric_frame):
    pts = stats.fit_line(metric_frame, "temp", "pm25", 100).orderBy("point_no").collect()
    assert len(pts) == 100
    slope, intercept = np.polyfit([row[4] for row in METRICS], [row[2] for row in METRICS], 1)
    assert pts[0].x == pytest.approx(19.0) and pts[-1].x == pytest.approx(24.0)
    assert pts[-1].y_fit == pytest.approx(24 * slope + intercept)


def test_rankings(metric_frame, spark):
    latest = [(r.rank, r.station_id, r.pm25) for r in kpis.rank_stations_latest(metric_frame).orderBy("rank").collect()]
    assert latest == [(1, "Dock", 63.0), (2, "Hill", 35.0)]
    period = [(r.station_id, r.pm25) for r in kpis.rank_stations_period(metric_frame).orderBy("rank").collect()]
    assert period == [("Dock", 36.0), ("Hill", pytest.approx(86 / 3))]
    ties = spark.createDataFrame([(ts("2025-01-01 00:00"), "B", 5.0), (ts("2025-01-01 00:00"), "A", 5.0), (ts("2025-01-01 00:00"), "C", None)],
                                 "timestamp timestamp, station_id string, pm25 double")
    assert [r.station_id for r in kpis.rank_stations_period(ties).orderBy("rank").collect()] == ["A", "B", "C"]


def test_latest_snapshot_is_global(spark):
    df = spark.createDataFrame([(ts("2025-01-01 01:00"), "A", 1.0), (ts("2025-01-01 02:00"), "A", 2.0), (ts("2025-01-01 01:00"), "B", 3.0)],
                               "timestamp timestamp, station_id string, pm25 double")
    assert [r.station_id for r in snapshots.latest_snapshot(df).collect()] == ["A"]


@pytest.fixture(scope="module")
def daily_frame(spark):
    rows = [
        (ts("2025-01-01 01:00"), "A", 10.0),
        (ts("2025-01-01 02:00"), "A", 30.0),
        (ts("2025-01-01 03:00"), "B", 80.0),
        (ts("2025-01-02 01:00"), "A", 60.0),
        (ts("2025-01-04 01:00"), "A", 200.0),
        (ts("2025-01-05 01:00"), "A", 190.0),
    ]
    return spark.createDataFrame(rows, "timestamp timestamp, station_id string, pm25 double")


def test_city_daily_mean_is_mean_of_station_means(daily_frame):
    out = {str(r.day): r.pm25 for r in timeseries.city_daily_means(daily_frame).collect()}
    assert out == {"2025-01-01": 50.0, "2025-01-02": 60.0, "2025-01-04": 200.0, "2025-01-05": 190.0}


def test_station_daily_means_keep_empty_days(daily_frame):
    rows = [(r.station_id, str(r.day), r.pm25) for r in timeseries.station_daily_means(daily_frame).orderBy("station_id", "day").collect()]
    assert [r for r in rows if r[0] == "A"] == [
        ("A", "2025-01-01", 20.0), ("A", "2025-01-02", 60.0), ("A", "2025-01-03", None),
        ("A", "2025-01-04", 200.0), ("A", "2025-01-05", 190.0),
    ]
    assert [r for r in rows if r[0] == "B"] == [("B", "2025-01-01", 80.0)]


def test_events_thresholds_and_labels(daily_frame):
    heavy = episodes.heavy_days(daily_frame).collect()
    shifts = episodes.sharp_shifts(daily_frame).collect()
    assert heavy[0].threshold == pytest.approx(197.0)
    assert shifts[0].threshold == pytest.approx(127.0)
    ev = sorted((str(r.day), r.event, r.description) for r in episodes.detect_events(daily_frame).collect())
    assert ("2025-01-04", "heavy_pollution", "PM25 high day (200.0)") in ev
    assert ("2025-01-04", "sharp_shift", "Rapid day-over-day shift (140.0)") in ev


def test_event_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(ts("2025-01-01 01:00"), "A", 72.25)], "timestamp timestamp, station_id string, pm25 double")
    ev = episodes.detect_events(df).collect()
    assert [(r.event, r.description) for r in ev] == [("heavy_pollution", "PM25 high day (72.2)")]


def test_metric_frame_event(metric_frame):
    ev = [(str(r.day), r.event, r.description) for r in episodes.detect_events(metric_frame).collect()]
    assert ev == [("2025-09-14", "heavy_pollution", "PM25 high day (32.3)")]


def test_winsorize_exact_quantiles(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0), (4, 40.0), (5, None)], "id int, pm25 double")
    out = {r.id: r.pm25_viz for r in stats.winsorize(df, ["pm25"]).collect()}
    assert out[1] == pytest.approx(10.3) and out[4] == pytest.approx(39.7)
    assert out[2] == 20.0 and out[3] == 30.0 and out[5] is None


def test_approx_winsorize_bounds_are_values_near_the_ranks(spark):
    df = spark.range(1000).select(F.col("id").alias("id"), (F.col("id") * 1.0).alias("pm25"))
    viz = [r.pm25_viz for r in stats.winsorize(df, ["pm25"], approx=True).collect()]
    lo, hi = min(viz), max(viz)
    assert abs(lo - 0.01 * 999) <= 5 and abs(hi - 0.99 * 999) <= 5


def test_sample_pairs_is_repeatable_and_exact_size(spark):
    rows = [(ts("2025-01-01 00:00") + dt.timedelta(hours=i), f"S{i % 7}", float(i % 13), float(i)) for i in range(500)]
    rows.append((ts("2025-02-01 00:00"), "S0", None, 1.0))
    df = spark.createDataFrame(rows, "timestamp timestamp, station_id string, temp double, pm25 double")
    a = sorted(map(tuple, stats.sample_pairs(df, n=50).collect()))
    b = sorted(map(tuple, stats.sample_pairs(df.repartition(7), n=50).collect()))
    assert a == b and len(a) == 50 and len(set(a)) == 50
    assert stats.sample_pairs(df, n=10_000).count() == 500


def test_sampled_fit_uses_returned_rows(spark):
    rows = [(ts("2025-01-01 00:00") + dt.timedelta(hours=i), "A", float(i), 2.0 * i + 1) for i in range(30)]
    df = spark.createDataFrame(rows, "timestamp timestamp, station_id string, temp double, pm25 double")
    out = stats.with_fitted(stats.sample_pairs(df, n=10)).collect()
    assert len(out) == 10 and all(math.isclose(r.y_fit, r.y) for r in out)


def test_recent_days_window_counts_back_from_last_local_day(spark):
    rows = [(ts(f"2025-01-{d:02d} 00:30"), "A", 1.0) for d in range(1, 11)]
    df = spark.createDataFrame(rows, "timestamp timestamp, station_id string, pm25 double")
    days = sorted(str(r.day) for r in selection.available_days(selection.filter_recent_days(df, 3)).collect())
    assert days == ["2025-01-08", "2025-01-09", "2025-01-10"]
    assert selection.filter_recent_days(df, 0).count() == 1


def test_order_observations_positions(spark):
    rows = [(ts("2025-01-01 00:00") + dt.timedelta(hours=i // 3), f"S{(i * 5) % 3}", float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "timestamp timestamp, station_id string, pm25 double").repartition(5)
    got = [(r.position, r.timestamp, r.station_id) for r in selection.order_observations(df).collect()]
    got.sort()
    assert [g[0] for g in got] == list(range(1, 31))
    keys = [(g[1], g[2]) for g in got]
    assert keys == sorted(keys)
    newest = sorted((r.position, r.timestamp, r.station_id) for r in selection.order_observations(df, newest_first=True).collect())
    assert newest[0][1] == max(k[0] for k in keys) and newest[0][2] == "S0"


def test_profile_and_lists(snapshot_frame, spark):
    p = selection.dataset_profile(snapshot_frame).collect()[0]
    assert (p.row_count, p.station_count, str(p.first_day), str(p.last_day)) == (6, 3, "2025-06-03", "2025-06-03")
    empty = selection.dataset_profile(snapshot_frame.where("false")).collect()[0]
    assert (empty.row_count, empty.station_count, empty.first_ts) == (0, 0, None)
    assert [(r.position, r.station_id) for r in selection.distinct_stations(snapshot_frame).collect()] == [(1, "Harbour"), (2, "Mill"), (3, "Park")]


def test_map_points_floor(spark):
    df = spark.createDataFrame([("A", 3.0), ("B", None), ("C", 8.0), ("D", float("nan"))], "station_id string, pm25 double")
    out = {r.station_id: r.marker_size for r in snapshots.map_points(df).collect()}
    assert out == {"A": 5.0, "B": 5.0, "C": 8.0, "D": 5.0}


def test_hotspot_spread(snapshot_frame):
    out = {r.timestamp: (r.min_value, r.max_value, r.spread) for r in snapshots.hotspot_spread(snapshot_frame).collect()}
    assert sorted(out.values()) == [(12.0, 31.0, 19.0), (17.0, 44.0, 27.0)]


def test_exact_quantiles_match_numpy_with_repeats(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.gamma(2.0, 20.0, 3000), 1)
    b = rng.integers(0, 5, 3000).astype(float)
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double").repartition(6)
    got = {(r.col, r.q): r.value for r in stats.exact_quantiles(df, ["a", "b"], [0.0, 0.01, 0.5, 0.99, 1.0]).collect()}
    bvals = np.array([y for _, y in rows if y is not None])
    for q in (0.0, 0.01, 0.5, 0.99, 1.0):
        assert got[("a", q)] == pytest.approx(float(np.quantile(a, q)))
        assert got[("b", q)] == pytest.approx(float(np.quantile(bvals, q)))


def test_load_observations_checks_table_and_keys(spark, tmp_path):
    from airpulse.sources.observations import prepare_observations, read_observations

    with pytest.raises(FileNotFoundError, match="observation table"):
        read_observations(spark, str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="station_id"):
        prepare_observations(spark.createDataFrame([(1.0,)], "pm25 double").withColumn("timestamp", F.current_timestamp()))
    naive = spark.createDataFrame([(dt.datetime(2025, 1, 1, 8, 0), "A", float("nan"))], "timestamp timestamp_ntz, station_id string, pm25 double")
    row = prepare_observations(naive).collect()[0]
    assert utc_naive(row.timestamp.replace(tzinfo=dt.timezone.utc)) == dt.datetime(2025, 1, 1, 0, 0) and row.pm25 is None


def test_station_table_filter_and_union_by_name(spark, snapshot_frame):
    from airpulse.sources.raw_rows import union_sources

    stations = spark.createDataFrame([("Mill",)], "station_id string")
    assert {r.station_id for r in selection.filter_stations(snapshot_frame, stations).collect()} == {"Mill"}
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([("y", 2)], "b string, id int")
    rows = sorted(map(tuple, union_sources([a, b, a]).select("id", "a", "b").collect()), key=str)
    assert rows == [(1, "x", None), (1, "x", None), (2, None, "y")]


def test_episode_spans_merge_consecutive_heavy_days(spark):
    import numpy as np

    values = [10.0] * 40
    for day, v in ((2, 95.0), (3, 96.0), (4, 97.0), (8, 98.0), (20, 50.0)):
        values[day] = v
    rows = [(ts("2025-01-01 01:00") + dt.timedelta(days=d), "A", v) for d, v in enumerate(values)]
    df = spark.createDataFrame(rows, "timestamp timestamp, station_id string, pm25 double")
    threshold = float(np.quantile(values, 0.9))
    heavy = [d for d, v in enumerate(values) if v >= threshold]
    expected, run = [], []
    for d in heavy:
        if run and d != run[-1] + 1:
            expected.append(run)
            run = []
        run.append(d)
    expected.append(run)

    def day(d):
        return str(dt.date(2025, 1, 1) + dt.timedelta(days=d))

    want = sorted((day(r[0]), day(r[-1]), len(r), day(max(r, key=lambda d: (values[d], d))), max(values[d] for d in r)) for r in expected)
    got = sorted((str(r.first_day), str(r.last_day), r.days, str(r.peak_day), r.peak_value)
                 for r in episodes.episode_spans(df, ["pm25"]).collect())
    assert got == want
    assert any(r[2] >= 3 for r in got)


def test_long_station_history_gets_its_whole_grid(spark):
    rows = [(ts("1990-01-01 00:00"), "A", 1.0), (ts("2024-01-01 00:00"), "A", 2.0)]
    grid = timeseries.densify_hourly(spark.createDataFrame(rows, "timestamp timestamp, station_id string, pm25 double"), ["pm25"])
    assert grid.count() == (rows[1][0] - rows[0][0]).total_seconds() // 3600 + 1


def test_recent_days_end_with_the_last_whole_second(spark):
    rows = [(ts("2025-01-01 12:00"), 1), (ts("2025-01-02 00:00"), 2), (ts("2025-01-03 23:59:59"), 3), (ts("2025-01-03 23:59:59.500000"), 4)]
    df = spark.createDataFrame(rows, "timestamp timestamp, n int")
    assert sorted(r.n for r in selection.filter_recent_days(df, 2).collect()) == [2, 3]
