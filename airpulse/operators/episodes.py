"""Pollution episodes from the city daily series: heavy days and sharp day-over-day shifts.

The daily series has one row per local day (per pollutant), so its windows and exact
quantiles are bounded by the time span, not by the number of readings.  The change,
both thresholds and the labels come from window functions over that one series, so
the observation table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import one_decimal
from airpulse.operators.timeseries import city_daily_means_long

EVENT_SCHEMA = "day date, event string, description string"


def daily_change(city_daily: DataFrame, value: str = "pm25", by: Sequence[str] = ()) -> DataFrame:
    """Adds ``change``: |value - value of the previous day present|; NULL for the first day."""
    w = Window.partitionBy(*by).orderBy("day") if by else Window.orderBy("day")
    return city_daily.withColumn("change", F.abs(F.col(value) - F.lag(value).over(w)))


def with_thresholds(
    changes: DataFrame, value: str = "value", heavy_q: float = 0.9, shift_q: float = 0.95, by: Sequence[str] = ()
) -> DataFrame:
    """Adds the exact quantile thresholds of the daily values and of the changes."""
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    return changes.withColumn("heavy_threshold", F.percentile(value, heavy_q).over(whole)).withColumn(
        "shift_threshold", F.percentile("change", shift_q).over(whole)
    )


def daily_episodes(
    df: DataFrame,
    pollutants: Sequence[str] | None = None,
    tz: str = config.TIMEZONE,
    heavy_q: float = 0.9,
    shift_q: float = 0.95,
) -> DataFrame:
    """(pollutant, day, value, stations, change, heavy_threshold, shift_threshold)."""
    long = city_daily_means_long(df, pollutants, tz)
    return with_thresholds(daily_change(long, "value", ["pollutant"]), "value", heavy_q, shift_q, ["pollutant"])


def heavy_days(df: DataFrame, pollutant: str = "pm25", q: float = 0.9, tz: str = config.TIMEZONE) -> DataFrame:
    """Days whose city daily mean reaches the exact q quantile of all daily means."""
    ep = daily_episodes(df, [pollutant], tz, heavy_q=q)
    return ep.where(F.col("value") >= F.col("heavy_threshold")).select(
        "day", F.col("value").alias(pollutant), F.col("heavy_threshold").alias("threshold")
    )


def sharp_shifts(df: DataFrame, pollutant: str = "pm25", q: float = 0.95, tz: str = config.TIMEZONE) -> DataFrame:
    """Days whose day-over-day change reaches the exact q quantile of all changes."""
    ep = daily_episodes(df, [pollutant], tz, shift_q=q)
    return ep.where(F.col("change") >= F.col("shift_threshold")).select(
        "day", "change", F.col("shift_threshold").alias("threshold")
    )


def label_events(episodes: DataFrame) -> DataFrame:
    """(pollutant, day, event, description) from a thresholded daily series."""
    heavy = episodes.where(F.col("value") >= F.col("heavy_threshold")).select(
        "pollutant",
        "day",
        F.lit(config.EVENT_HEAVY).alias("event"),
        F.concat(F.upper("pollutant"), F.lit(" high day ("), one_decimal(F.col("value")), F.lit(")")).alias(
            "description"
        ),
    )
    shift = episodes.where(F.col("change") >= F.col("shift_threshold")).select(
        "pollutant",
        "day",
        F.lit(config.EVENT_SHIFT).alias("event"),
        F.concat(F.lit("Rapid day-over-day shift ("), one_decimal(F.col("change")), F.lit(")")).alias("description"),
    )
    return heavy.unionByName(shift)


def detect_events(
    df: DataFrame, pollutant: str = "pm25", tz: str = config.TIMEZONE, heavy_q: float = 0.9, shift_q: float = 0.95
) -> DataFrame:
    """(day, event, description): heavy days and sharp shifts of the city daily mean."""
    if pollutant not in df.columns:
        return df.sparkSession.createDataFrame([], EVENT_SCHEMA)
    return label_events(daily_episodes(df, [pollutant], tz, heavy_q, shift_q)).select("day", "event", "description")


def events_all_pollutants(
    df: DataFrame,
    pollutants: Sequence[str] | None = None,
    tz: str = config.TIMEZONE,
    heavy_q: float = 0.9,
    shift_q: float = 0.95,
) -> DataFrame:
    """Heavy-day and sharp-shift events for several pollutants from one daily series."""
    return label_events(daily_episodes(df, pollutants, tz, heavy_q, shift_q))


def episode_spans(
    df: DataFrame,
    pollutants: Sequence[str] | None = None,
    tz: str = config.TIMEZONE,
    heavy_q: float = 0.9,
) -> DataFrame:
    """Runs of consecutive heavy days merged into episodes, per pollutant.

    (pollutant, first_day, last_day, days, peak_day, peak_value): heavy days as in
    ``heavy_days``; consecutive calendar days form one episode (a day without a
    city mean breaks it).  Days are numbered per pollutant, and a run is the set of
    days whose date minus its number is constant; the series is bounded by days.
    """
    ep = daily_episodes(df, pollutants, tz, heavy_q=heavy_q)
    heavy = ep.where(F.col("value") >= F.col("heavy_threshold")).select("pollutant", "day", "value")
    n = F.row_number().over(Window.partitionBy("pollutant").orderBy("day"))
    runs = heavy.withColumn("_run", F.date_sub(F.col("day"), n - 1))
    return runs.groupBy("pollutant", "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.max(F.struct("value", F.col("day"))).alias("_peak"),
    ).select(
        "pollutant",
        "first_day",
        "last_day",
        "days",
        F.col("_peak.day").alias("peak_day"),
        F.col("_peak.value").alias("peak_value"),
    )
