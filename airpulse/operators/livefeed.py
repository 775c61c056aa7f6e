"""Live feed: located readings, the wide table, coverage, the gate and the fallback.

Coverage counts distinct station-hours with two stacked partial aggregations
((station, hour), then station) instead of DISTINCT aggregates, so no group ever
holds more than one station's hours of a window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import MICROS_PER_HOUR, hour_floor, nan_columns_to_null, ts_literal, whole_percent
from airpulse.functions.ordering import with_position
from airpulse.operators.snapshots import latest_snapshot

WIDE_KEY = ("timestamp", "station_id", "lat", "lon")
LOCATED_COLUMNS = (
    "payload_id", "result_no", "location_id", "timestamp", "station_id", "lat", "lon", "parameter", "value",
)
COVERAGE_SCHEMA = "as_of timestamp, observed_station_hours bigint, stations bigint, coverage double"


def locate_measurements(measurements: DataFrame, directory: DataFrame) -> DataFrame:
    """Station name and coordinates on each reading; readings of unlisted locations drop.

    The directory has one row per location; Spark broadcasts it when its measured
    size allows and shuffles otherwise.
    """
    d = directory.select("location_id", F.col("station_name").alias("station_id"), "lat", "lon")
    return measurements.join(d, "location_id", "inner").select(*LOCATED_COLUMNS)


def pivot_measurements(located: DataFrame, parameters: Sequence[str] = config.FEED_PARAMETERS) -> DataFrame:
    """Wide table: one row per (timestamp, station_id, lat, lon), the mean of each parameter.

    The parameter list is declared, so the schema does not depend on the data and
    readings of other parameters are ignored.  Rows with NULL keys are dropped.
    """
    params = list(parameters)
    kept = located.where(
        F.col("timestamp").isNotNull()
        & F.col("station_id").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("value").isNotNull()
        & F.col("parameter").isin(params)
    )
    return kept.groupBy(*WIDE_KEY).agg(
        *[F.avg(F.when(F.col("parameter") == p, F.col("value"))).alias(p) for p in params]
    )


def _as_of(wide: DataFrame, as_of: dt.datetime | str | Column | None, tz: str) -> Column:
    if as_of is None:
        return wide.select(F.max("timestamp")).scalar()
    if isinstance(as_of, Column):
        return as_of
    return ts_literal(as_of, tz)


def recent_window(
    wide: DataFrame, hours: int = config.COVERAGE_HOURS, as_of: dt.datetime | str | Column | None = None, tz: str = config.TIMEZONE
) -> DataFrame:
    """Wide rows with as_of - hours <= timestamp <= as_of (as_of defaults to the newest row)."""
    end = _as_of(wide, as_of, tz)
    ts = F.col("timestamp")
    # The end is projected once, so a scalar subquery behind it runs once.
    marked = wide.select("*", end.alias("_end"))
    cond = (ts >= F.col("_end") - F.make_dt_interval(F.lit(0), F.lit(hours))) & (ts <= F.col("_end"))
    return marked.where(cond).drop("_end")


def coverage_ratio(observed: Column, stations: Column, hours: int) -> Column:
    expected = stations * F.lit(max(hours, 1))
    return F.when(stations > 0, F.least(F.lit(1.0), observed / expected)).otherwise(F.lit(0.0)).cast("double")


def station_hour_coverage(
    wide: DataFrame, hours: int = config.COVERAGE_HOURS, as_of: dt.datetime | str | Column | None = None, tz: str = config.TIMEZONE
) -> DataFrame:
    """One row: as_of, distinct station-hours and stations in the trailing window, coverage."""
    end = _as_of(wide, as_of, tz)
    window = recent_window(wide, hours, end, tz)
    per_hour = window.groupBy("station_id", hour_floor("timestamp").alias("_hour")).agg(F.max("timestamp").alias("_mx"))
    per_station = per_hour.groupBy("station_id").agg(F.count(F.lit(1)).alias("_hours"), F.max("_mx").alias("_mx"))
    totals = per_station.agg(
        F.coalesce(F.sum("_hours"), F.lit(0)).cast("bigint").alias("observed_station_hours"),
        F.count(F.lit(1)).cast("bigint").alias("stations"),
        F.max("_mx").alias("_mx"),
    )
    # Without an explicit as_of the window ends at the newest row, which it contains.
    as_of_col = F.col("_mx") if as_of is None else end
    return totals.select(
        as_of_col.alias("as_of"),
        "observed_station_hours",
        "stations",
        coverage_ratio(F.col("observed_station_hours"), F.col("stations"), hours).alias("coverage"),
    )


def status_message(coverage: Column, stations: Column, min_coverage: float) -> Column:
    pct = whole_percent(coverage)
    threshold = f"{min_coverage * 100:.0f}%"
    return (
        F.when(stations == 0, F.lit(config.STATUS_EMPTY))
        .when(
            coverage >= F.lit(min_coverage),
            F.concat(F.lit("Realtime coverage "), pct, F.lit(" is sufficient.")),
        )
        .otherwise(F.concat(F.lit("Realtime coverage "), pct, F.lit(f" is below threshold {threshold}.")))
    )


def feed_status(
    wide: DataFrame,
    hours: int = config.COVERAGE_HOURS,
    min_coverage: float = config.MIN_COVERAGE,
    as_of: dt.datetime | str | Column | None = None,
    tz: str = config.TIMEZONE,
) -> DataFrame:
    """One row: success (coverage >= min_coverage), coverage and a status message."""
    cov = station_hour_coverage(wide, hours, as_of, tz)
    ok = (F.col("stations") > 0) & (F.col("coverage") >= F.lit(min_coverage))
    return cov.select(
        ok.alias("success"),
        F.col("coverage"),
        status_message(F.col("coverage"), F.col("stations"), min_coverage).alias("message"),
    )


def live_or_fallback(
    wide: DataFrame,
    history: DataFrame,
    hours: int = config.COVERAGE_HOURS,
    min_coverage: float = config.MIN_COVERAGE,
    as_of: dt.datetime | str | Column | None = None,
    tz: str = config.TIMEZONE,
) -> tuple[DataFrame, DataFrame]:
    """(status, rows): the live window if the gate passes, else the latest history snapshot.

    Both sides are planned; the status enters each as a scalar subquery, so exactly
    one side yields rows.  Columns a side lacks are NULL; ``source`` names the side.
    """
    status = feed_status(wide, hours, min_coverage, as_of, tz)
    passed = status.select("success").scalar()
    live = recent_window(wide, hours, as_of, tz).where(passed).withColumn("source", F.lit("live"))
    hist = latest_snapshot(nan_columns_to_null(history)).where(~passed).withColumn("source", F.lit("history"))
    rows = live.unionByName(hist, allowMissingColumns=True)
    return status, rows


MONITOR_COLUMNS = (
    "source", "timestamp", "station_id", "lat", "lon", "pm25", "pm10", "no2", "so2", "co", "o3",
    "temperature", "relativehumidity", "um003", "temp", "humidity", "wind_speed",
)


def monitor_rows(rows: DataFrame, columns: Sequence[str] = MONITOR_COLUMNS) -> DataFrame:
    """The fallback rows in a fixed column order; columns absent on both sides are NULL."""
    have = set(rows.columns)
    return rows.select(*[F.col(c) if c in have else F.lit(None).cast("double").alias(c) for c in columns])


def realtime_monitor_view(status: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows newest first with a position, each with the feed's coverage and message."""
    s = status.select(F.struct("coverage", "message")).scalar()
    view = monitor_rows(rows).withColumn("coverage", s["coverage"]).withColumn("message", s["message"])
    numbered = with_position(
        view, F.col("timestamp").desc(), F.col("station_id").asc(), F.col("lat").asc(), F.col("lon").asc()
    )
    return numbered.select("position", *view.columns)


def hourly_coverage_windows(
    wide: DataFrame, hours: int = config.COVERAGE_HOURS, min_coverage: float = config.MIN_COVERAGE
) -> DataFrame:
    """Coverage and gate for every window [start, start + hours) on whole hours holding rows.

    Distinct station-hours come first (a partial aggregation); each then counts in
    the ``hours`` windows containing it, aggregated per (window, station) and per window.
    """
    units = wide.groupBy("station_id", hour_floor("timestamp").alias("_hour")).agg(F.lit(1).alias("_one"))
    back = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_back")
    starts = units.select("station_id", "_hour", back).select(
        "station_id",
        F.timestamp_micros(F.unix_micros("_hour") - F.col("_back") * F.lit(MICROS_PER_HOUR)).alias("window_start"),
    )
    per_station = starts.groupBy("window_start", "station_id").agg(F.count(F.lit(1)).alias("_hours"))
    per_window = per_station.groupBy("window_start").agg(
        F.sum("_hours").cast("bigint").alias("observed_station_hours"),
        F.count(F.lit(1)).cast("bigint").alias("stations"),
    )
    cov = coverage_ratio(F.col("observed_station_hours"), F.col("stations"), hours)
    return per_window.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(hours))).alias("window_end"),
        "observed_station_hours",
        "stations",
        cov.alias("coverage"),
        (cov >= F.lit(min_coverage)).alias("success"),
    )
