"""Snapshots of the network at one instant: latest, nearest to a target, playback frames.

An instant is chosen by one aggregation over the timestamp column (a scalar
subquery); rows are then selected by equality on it, so no per-station work and no
cross product is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import add_hours, nan_to_null, ts_literal


def latest_instant(df: DataFrame) -> Column:
    """The table's largest timestamp, as a scalar subquery."""
    return df.select(F.max("timestamp")).scalar()


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Every row at the table's largest timestamp; stations that ended earlier are absent."""
    return df.where(F.col("timestamp") == latest_instant(df))


def _target(target: dt.datetime | str | Column, tz: str) -> Column:
    return target if isinstance(target, Column) else ts_literal(target, tz)


def nearest_instant(df: DataFrame, target: Column) -> Column:
    """The timestamp equal to ``target``, else the nearest one, the earlier on a tie."""
    dist = F.abs(F.unix_micros("timestamp") - F.unix_micros(target))
    return df.select(F.min(F.struct(dist.alias("d"), F.col("timestamp").alias("t")))["t"]).scalar()


def _snapshot_columns(df: DataFrame, pollutant: str) -> list[Column]:
    cols = [F.col(c) for c in ("timestamp", "station_id", "lat", "lon") if c in df.columns]
    if pollutant in df.columns:
        cols.append(nan_to_null(pollutant).alias(pollutant))
    return cols


def nearest_snapshot(
    df: DataFrame, pollutant: str = "pm25", target: dt.datetime | str | Column = None, tz: str = config.TIMEZONE
) -> DataFrame:
    """Rows at the requested instant or the nearest instant the table holds."""
    chosen = nearest_instant(df, _target(target, tz))
    return df.where(F.col("timestamp") == chosen).select(*_snapshot_columns(df, pollutant))


def playback_frames(
    df: DataFrame,
    pollutant: str = "pm25",
    start: dt.datetime | str | Column = None,
    hours: int = 12,
    tz: str = config.TIMEZONE,
) -> DataFrame:
    """One nearest snapshot per frame ``start + frame_no`` hours, as one plan.

    One aggregation finds, for every frame, the last timestamp at or before its
    target and the first at or after it; the nearer wins (the earlier on a tie).
    The frame table has ``hours`` rows and is broadcast onto the rows.
    """
    start_c = _target(start, tz)
    hour_us = 3_600_000_000
    ts = F.col("timestamp")
    # Offsets from the start are computed once, so the start is referenced once.
    offsets = df.select(ts, (F.unix_micros(ts) - F.unix_micros(start_c)).alias("_d"))
    d = F.col("_d")
    aggs = []
    for i in range(hours):
        aggs += [
            F.max(F.when(d <= i * hour_us, ts)).alias(f"b{i}"),
            F.min(F.when(d >= i * hour_us, ts)).alias(f"a{i}"),
        ]
    near = offsets.agg(*aggs).select(start_c.alias("_start"), "*")
    frames = []
    for i in range(hours):
        t = add_hours(F.col("_start"), i)
        b, a = F.col(f"b{i}"), F.col(f"a{i}")
        pick_before = a.isNull() | (
            b.isNotNull() & ((F.unix_micros(t) - F.unix_micros(b)) <= (F.unix_micros(a) - F.unix_micros(t)))
        )
        chosen = F.when(pick_before, b).otherwise(a)
        frames.append(F.struct(F.lit(i).alias("frame_no"), t.alias("target_ts"), chosen.alias("_chosen")))
    frame_table = near.select(F.inline(F.array(*frames))).where(F.col("_chosen").isNotNull())
    rows = df.select(*_snapshot_columns(df, pollutant))
    joined = rows.join(F.broadcast(frame_table), rows["timestamp"] == frame_table["_chosen"])
    out = [F.col("frame_no").cast("int"), F.col("target_ts")] + [F.col(c) for c in rows.columns]
    return joined.select(*out)


def map_points(snapshot: DataFrame, pollutant: str = "pm25", floor: float = 5.0) -> DataFrame:
    """Adds ``marker_size``: the value, never below ``floor``; missing gives ``floor``."""
    v = nan_to_null(pollutant) if pollutant in snapshot.columns else F.lit(None).cast("double")
    return snapshot.withColumn("marker_size", F.greatest(F.coalesce(v, F.lit(floor)), F.lit(floor)).cast("double"))


def hotspot_spread(df: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Per timestamp: lowest and highest station value and their difference."""
    v = nan_to_null(pollutant) if pollutant in df.columns else F.lit(None).cast("double")
    return df.groupBy("timestamp").agg(F.min(v).alias("min_value"), F.max(v).alias("max_value")).select(
        "timestamp",
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
        (F.col("max_value") - F.col("min_value")).cast("double").alias("spread"),
    )


def snapshot_spread(snapshot: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """One row for a single-instant snapshot: its timestamp, min, max and spread."""
    v = nan_to_null(pollutant) if pollutant in snapshot.columns else F.lit(None).cast("double")
    return snapshot.agg(
        F.max("timestamp").alias("timestamp"), F.min(v).alias("min_value"), F.max(v).alias("max_value")
    ).select(
        "timestamp",
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
        (F.col("max_value") - F.col("min_value")).cast("double").alias("spread"),
    )
