"""Dashboard views: what the overview, playback and correlation pages show by default.

Each view is a lazy plan over the observation table; the default working set is the
last 180 local days with at least one pollutant value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import instant_at, local_day
from airpulse.functions.ordering import small_position
from airpulse.operators import episodes, kpis, selection, snapshots, stats, timeseries

DEFAULT_DAYS = 180
PLAYBACK_DAYS = 90
PLAYBACK_FRAMES = 12
PLAYBACK_START_HOUR = 12
SCATTER_POINTS = 7000


def overview_kpis(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    return kpis.kpi_summary(selection.default_working_set(df, DEFAULT_DAYS, tz), "pm25")


def overview_ranking(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    return kpis.rank_stations_latest(selection.default_working_set(df, DEFAULT_DAYS, tz), "pm25", 12)


def overview_trend(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    return timeseries.station_daily_means(selection.default_working_set(df, DEFAULT_DAYS, tz), "pm25", tz)


def overview_events(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Event labels newest first; heavy_pollution before sharp_shift on one day (bounded by days)."""
    ev = episodes.detect_events(selection.default_working_set(df, DEFAULT_DAYS, tz), "pm25", tz)
    order = [F.col("day").desc(), F.when(F.col("event") == config.EVENT_HEAVY, 0).otherwise(1)]
    return small_position(ev, *order, dtype="int").select("position", "day", "event", "description")


def playback_working_set(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    return selection.default_working_set(df, PLAYBACK_DAYS, tz)


def playback_start(working: DataFrame, tz: str = config.TIMEZONE):
    """12:00 local on the working set's last local day, as a scalar subquery."""
    last_day = working.select(local_day(F.max("timestamp"), tz)).scalar()
    return instant_at(last_day, tz, PLAYBACK_START_HOUR)


def playback_default_frames(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    working = playback_working_set(df, tz)
    return snapshots.playback_frames(working, "pm25", playback_start(working, tz), PLAYBACK_FRAMES, tz)


def playback_default_spread(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    working = playback_working_set(df, tz)
    snap = snapshots.nearest_snapshot(working, "pm25", playback_start(working, tz), tz)
    return snapshots.snapshot_spread(snap, "pm25")


def correlation_recent_matrix(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    return stats.correlation_matrix(selection.default_working_set(df, DEFAULT_DAYS, tz))


def sampled_regression(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """The correlation page scatter: 7,000 recent pairs with the line fitted to them."""
    recent = selection.filter_recent_days(df, DEFAULT_DAYS, tz)
    return stats.with_fitted(stats.sample_pairs(recent, "temp", "pm25", SCATTER_POINTS, 42))
