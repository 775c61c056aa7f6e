"""Properties on generated series: grid shape, interpolation, coverage bounds, partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airpulse.operators import livefeed, stats, timeseries

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

series = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 50))),
    min_size=1,
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(BASE + dt.timedelta(hours=h), s, None if v is None else float(v)) for s, h, v in rows]
    return spark.createDataFrame(data, "timestamp timestamp, station_id string, pm25 double")


@SETTINGS
@given(rows=series)
def test_grid_has_unique_contiguous_hours_and_keeps_known_values(spark, rows):
    df = frame(spark, rows)
    filled = timeseries.interpolate_gaps(timeseries.densify_hourly(df, ["pm25"]), ["pm25"], chunk_hours=7)
    got = {}
    for r in filled.collect():
        got.setdefault(r.station_id, []).append((r.timestamp, r.pm25))
    for station, vals in got.items():
        hours = sorted(v[0] for v in vals)
        assert len(hours) == len(set(hours))
        assert all((b - a) == dt.timedelta(hours=1) for a, b in zip(hours, hours[1:]))
        mine = [h for s, h, _ in rows if s == station]
        assert len(hours) == max(mine) - min(mine) + 1
    known = {(s, BASE + dt.timedelta(hours=h)): float(v) for s, h, v in rows if v is not None}
    for station, vals in got.items():
        for t, v in vals:
            key = (station, t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc))
            if key in known:
                assert v == known[key]


@SETTINGS
@given(rows=series)
def test_coverage_is_a_share(spark, rows):
    df = frame(spark, rows).where("pm25 is not null").selectExpr("*", "1.0 as lat", "1.0 as lon")
    cov = livefeed.station_hour_coverage(df).collect()[0].coverage
    assert 0.0 <= cov <= 1.0
    for r in livefeed.hourly_coverage_windows(df).collect():
        assert 0.0 <= r.coverage <= 1.0 and r.stations >= 1


@SETTINGS
@given(rows=series)
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = frame(spark, rows).selectExpr("*", "pm25 * 2 as pm10")
    a = sorted(map(tuple, stats.correlation_matrix(df, ["pm25", "pm10"]).collect()))
    b = sorted(map(tuple, stats.correlation_matrix(df.repartition(5), ["pm25", "pm10"]).collect()))
    assert [x[:2] + (x[3],) for x in a] == [x[:2] + (x[3],) for x in b]
    for x, y in zip(a, b):
        assert (x[2] is None) == (y[2] is None)
        if x[2] is not None:
            assert abs(x[2] - y[2]) < 1e-9
    d1 = sorted(map(tuple, timeseries.densify_hourly(df, ["pm25"]).collect()))
    d2 = sorted(map(tuple, timeseries.densify_hourly(df.repartition(3), ["pm25"]).collect()))
    assert d1 == d2
