"""Row selection over the observation table, plus the table's profile and choice lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import instant_at, local_day, nan_to_null, present_columns, ts_literal
from airpulse.functions.ordering import small_position, with_position


def filter_date_range(
    df: DataFrame, date_range: Sequence[dt.date | str] | None, tz: str = config.TIMEZONE
) -> DataFrame:
    """Rows from the first day 00:00:00 to the last day 23:59:59 local time, inclusive.

    The bounds are plan-time literals, so the comparison reaches the Parquet scan.
    Without exactly two dates there is no date condition.
    """
    if date_range is None or len(date_range) != 2:
        return df
    start, end = (dt.date.fromisoformat(d) if isinstance(d, str) else d for d in date_range)
    lo = ts_literal(dt.datetime.combine(start, dt.time(0, 0, 0)), tz)
    hi = ts_literal(dt.datetime.combine(end, dt.time(23, 59, 59)), tz)
    return df.where((F.col("timestamp") >= lo) & (F.col("timestamp") <= hi))


def filter_stations(df: DataFrame, stations: Sequence[str] | DataFrame | None) -> DataFrame:
    """Rows of the listed stations (exact names); an empty list keeps every row.

    A station table is applied as a left-semi join.
    """
    if stations is None:
        return df
    if isinstance(stations, DataFrame):
        return df.join(stations.select("station_id"), "station_id", "left_semi")
    if len(stations) == 0:
        return df
    return df.where(F.col("station_id").isin(list(stations)))


def filter_any_measure(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drops rows where every listed column that exists is NULL (NaN counts as NULL)."""
    have = present_columns(df, cols if cols is not None else config.POLLUTANTS)
    if not have:
        return df
    cond = None
    for c in have:
        term = nan_to_null(c).isNotNull()
        cond = term if cond is None else (cond | term)
    return df.where(cond)


def filter_observations(
    df: DataFrame,
    date_range: Sequence[dt.date | str] | None = None,
    stations: Sequence[str] | None = None,
    pollutants: Sequence[str] | None = None,
    tz: str = config.TIMEZONE,
) -> DataFrame:
    """Date range AND station list AND at least one pollutant value."""
    return filter_any_measure(filter_stations(filter_date_range(df, date_range, tz), stations), pollutants)


def filter_recent_days(df: DataFrame, days: int = 180, tz: str = config.TIMEZONE) -> DataFrame:
    """The last ``days`` local calendar days, to 23:59:59 of the data's own last day.

    The first kept day is never before the table's first day.  Both bounds are plain
    instants from one scalar aggregate, so the scan can skip files by them.
    """
    bounds = df.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).select(
        F.greatest(
            F.date_sub(local_day("hi", tz), max(days - 1, 0)), local_day("lo", tz)
        ).alias("first_day"),
        local_day("hi", tz).alias("last_day"),
    )
    first = bounds.select(instant_at(F.col("first_day"), tz)).scalar()
    last = bounds.select(instant_at(F.date_add("last_day", 1), tz) - F.expr("INTERVAL 1 SECOND")).scalar()
    return df.where((F.col("timestamp") >= first) & (F.col("timestamp") <= last))


def default_working_set(df: DataFrame, days: int = 180, tz: str = config.TIMEZONE) -> DataFrame:
    """Dashboard default: the recent days, all stations, rows with a pollutant value."""
    return filter_any_measure(filter_recent_days(df, days, tz), config.POLLUTANTS)


def order_observations(df: DataFrame, newest_first: bool = False) -> DataFrame:
    """Canonical order (timestamp, station_id) with a 1-based ``position`` column.

    ``newest_first`` reverses time only; station_id stays ascending.
    """
    ts = F.col("timestamp").desc() if newest_first else F.col("timestamp").asc()
    numbered = with_position(df, ts, F.col("station_id").asc())
    return numbered.select("position", *df.columns)


def dataset_profile(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Row and station counts, first and last instant and their local days."""
    prof = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("station_id").cast("bigint").alias("station_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return prof.select(
        "row_count",
        "station_count",
        "first_ts",
        "last_ts",
        local_day("first_ts", tz).alias("first_day"),
        local_day("last_ts", tz).alias("last_day"),
    )


def distinct_stations(df: DataFrame) -> DataFrame:
    """Distinct non-NULL stations numbered in code-point order (bounded by the network size)."""
    names = df.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    return small_position(names, F.col("station_id").asc()).select("position", "station_id")


def available_days(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Distinct local days with rows, numbered in date order (bounded by the span)."""
    days = df.select(local_day("timestamp", tz).alias("day")).distinct()
    return small_position(days, F.col("day").asc()).select("position", "day")
