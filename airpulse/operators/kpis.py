"""Headline indicators, exceedance counts and station rankings.

Every indicator is a conditional aggregate in one pass over the table; the latest
instant enters as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import nan_to_null, present_columns
from airpulse.operators.snapshots import latest_instant

KPI_SCHEMA = "latest_mean double, rolling_24h_mean double, exceed_hours bigint, station_spread double"


def _threshold(pollutant: str, thresholds: Mapping[str, float] | None) -> float | None:
    table = thresholds if thresholds else config.THRESHOLDS
    return table.get(pollutant)


def _kpi_aggs(v: Column, latest: Column, hours: int, threshold: float | None, prefix: str = "") -> list[Column]:
    ts = F.col("timestamp")
    at_latest = F.when(ts == latest, v)
    recent = F.when(ts >= latest - F.make_dt_interval(F.lit(0), F.lit(hours)), v)
    exceed = F.count_if(v > F.lit(threshold)) if threshold is not None else F.lit(0)
    return [
        F.avg(at_latest).alias(f"{prefix}latest_mean"),
        F.avg(recent).alias(f"{prefix}rolling_24h_mean"),
        exceed.cast("bigint").alias(f"{prefix}exceed_hours"),
        (F.max(at_latest) - F.min(at_latest)).cast("double").alias(f"{prefix}station_spread"),
    ]


def kpi_summary(
    df: DataFrame, pollutant: str = "pm25", thresholds: Mapping[str, float] | None = None, hours: int = 24
) -> DataFrame:
    """latest_mean, rolling_24h_mean (inclusive 24-hour window), exceed_hours, station_spread.

    A given threshold map replaces the defaults; a pollutant missing from it never
    exceeds.  Empty input or an absent pollutant gives NULL, NULL, 0, NULL.
    """
    if pollutant not in df.columns:
        return df.sparkSession.createDataFrame([(None, None, 0, None)], KPI_SCHEMA)
    v = nan_to_null(pollutant).cast("double")
    # The latest instant is projected once, so its scalar subquery runs once.
    marked = df.select("timestamp", v.alias("_v"), latest_instant(df).alias("_latest"))
    return marked.agg(*_kpi_aggs(F.col("_v"), F.col("_latest"), hours, _threshold(pollutant, thresholds)))


def kpi_all_pollutants(
    df: DataFrame, pollutants: Sequence[str] | None = None, thresholds: Mapping[str, float] | None = None, hours: int = 24
) -> DataFrame:
    """The headline indicators for several pollutants from one aggregation, one row each."""
    cols = present_columns(df, pollutants if pollutants is not None else config.POLLUTANTS)
    marked = df.select("timestamp", *[nan_to_null(c).cast("double").alias(c) for c in cols], latest_instant(df).alias("_latest"))
    aggs = []
    for c in cols:
        aggs += _kpi_aggs(F.col(c), F.col("_latest"), hours, _threshold(c, thresholds), prefix=f"{c}__")
    wide = marked.agg(*aggs)
    rows = []
    for c in cols:
        thr = _threshold(c, thresholds)
        rows.append(
            F.struct(
                F.lit(c).alias("pollutant"),
                F.lit(thr).cast("double").alias("threshold"),
                F.col(f"{c}__latest_mean").alias("latest_mean"),
                F.col(f"{c}__rolling_24h_mean").alias("rolling_24h_mean"),
                F.col(f"{c}__exceed_hours").alias("exceed_hours"),
                F.col(f"{c}__station_spread").alias("station_spread"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def exceedance_hours_by_station(
    df: DataFrame, pollutants: Sequence[str] | None = None, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Per station and pollutant: hours with a value and hours strictly above the threshold.

    One partial aggregation per station over all pollutants, then unpivoted.
    """
    cols = list(pollutants if pollutants is not None else config.POLLUTANTS)
    aggs = []
    for c in cols:
        v = nan_to_null(c).cast("double") if c in df.columns else F.lit(None).cast("double")
        thr = _threshold(c, thresholds)
        aggs.append(F.count(v).alias(f"{c}__valued"))
        aggs.append((F.count_if(v > F.lit(thr)) if thr is not None else F.lit(0)).alias(f"{c}__exceed"))
    per_station = df.groupBy("station_id").agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("pollutant"),
            F.col(f"{c}__valued").cast("bigint").alias("valued_hours"),
            F.col(f"{c}__exceed").cast("bigint").alias("exceed_hours"),
        )
        for c in cols
    ]
    return per_station.select("station_id", F.inline(F.array(*rows)))


def _rank(means: DataFrame, value: str, top_n: int) -> DataFrame:
    order = [F.col(value).desc_nulls_last(), F.col("station_id").asc()]
    top = means.orderBy(*order).limit(top_n)
    # At most top_n rows: a single window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "station_id", value
    )


def rank_stations_latest(df: DataFrame, pollutant: str = "pm25", top_n: int = 12) -> DataFrame:
    """Top stations by mean value in the latest snapshot (NULL means last, ties by name)."""
    if pollutant not in df.columns:
        return df.sparkSession.createDataFrame([], f"rank int, station_id string, {pollutant} double")
    snap = df.where(F.col("timestamp") == latest_instant(df))
    means = snap.groupBy("station_id").agg(F.avg(nan_to_null(pollutant)).cast("double").alias(pollutant))
    return _rank(means, pollutant, top_n)


def rank_stations_period(df: DataFrame, pollutant: str = "pm25", top_n: int = 12) -> DataFrame:
    """Top stations by mean value over all rows (NULL means last, ties by name)."""
    if pollutant not in df.columns:
        return df.sparkSession.createDataFrame([], f"rank int, station_id string, {pollutant} double")
    means = df.groupBy("station_id").agg(F.avg(nan_to_null(pollutant)).cast("double").alias(pollutant))
    return _rank(means, pollutant, top_n)


def rank_stations_all_pollutants(df: DataFrame, pollutants: Sequence[str] | None = None, top_n: int = 12) -> DataFrame:
    """Period rankings for several pollutants: one aggregation per station, ranked per pollutant.

    The ranking window holds one row per station and pollutant, bounded by the network size.
    """
    cols = present_columns(df, pollutants if pollutants is not None else config.POLLUTANTS)
    means = df.groupBy("station_id").agg(*[F.avg(nan_to_null(c)).cast("double").alias(c) for c in cols])
    long = means.select(
        "station_id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("pollutant"), F.col(c).alias("mean_value")) for c in cols])),
    )
    w = Window.partitionBy("pollutant").orderBy(F.col("mean_value").desc_nulls_last(), F.col("station_id").asc())
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
    return ranked.select("pollutant", "rank", "station_id", "mean_value")


def latest_mean(df: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """One row: the mean over the rows at the table's latest timestamp."""
    return kpi_summary(df, pollutant).select("latest_mean")


def trailing_mean(df: DataFrame, pollutant: str = "pm25", hours: int = 24) -> DataFrame:
    """One row: the pooled mean of rows with timestamp >= latest - hours (both ends included)."""
    return kpi_summary(df, pollutant, hours=hours).select("rolling_24h_mean")


def exceedance_count(df: DataFrame, pollutant: str = "pm25", thresholds: Mapping[str, float] | None = None) -> DataFrame:
    """One row: the number of rows (station-hours) strictly above the pollutant's threshold."""
    return kpi_summary(df, pollutant, thresholds).select("exceed_hours")


def station_spread(df: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """One row: max - min over the rows at the table's latest timestamp."""
    return kpi_summary(df, pollutant).select("station_spread")
