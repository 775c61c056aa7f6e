"""Coordinates and weather for the hourly station table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import relative_humidity


def station_registry(sites: DataFrame) -> DataFrame:
    """(station_id, lat, lon) from a registry keyed by the exact station name."""
    return sites.select(F.col("site_name").alias("station_id"), "lat", "lon")


def attach_coordinates(
    df: DataFrame, stations: DataFrame, default: tuple[float, float] = config.DEFAULT_POINT
) -> DataFrame:
    """Registry lat / lon by exact station name; unknown stations get the default point.

    The registry is one row per station.  Spark broadcasts it when its measured size
    is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    reg = stations.select(
        "station_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.lit(True).alias("_reg")
    )
    joined = df.join(reg, "station_id", "left")
    return joined.withColumn("lat", F.coalesce(F.col("_lat"), F.lit(default[0]))).withColumn(
        "lon", F.coalesce(F.col("_lon"), F.lit(default[1]))
    ).withColumn("registered", F.coalesce(F.col("_reg"), F.lit(False))).drop("_lat", "_lon", "_reg")


def join_weather(df: DataFrame, weather: DataFrame | None) -> DataFrame:
    """City weather by hour onto every station row (one series for all stations)."""
    if weather is None:
        return df
    return df.join(weather.select("timestamp", "temp_api", "humidity_api", "wind_speed_api"), "timestamp", "left")


def derive_humidity(df: DataFrame) -> DataFrame:
    """``humidity_local`` from station temperature and dew point (Magnus form)."""
    if "temp_local" in df.columns and "dewp_local" in df.columns:
        return df.withColumn("humidity_local", relative_humidity(F.col("temp_local"), F.col("dewp_local")))
    return df.withColumn("humidity_local", F.lit(None).cast("double"))


def coalesce_weather(df: DataFrame) -> DataFrame:
    """temp, humidity, wind_speed: the city value first, else the station's own."""
    def pick(api: str, local: str):
        a = F.col(api) if api in df.columns else F.lit(None).cast("double")
        b = F.col(local) if local in df.columns else F.lit(None).cast("double")
        return F.coalesce(a, b)

    return df.select(
        "*",
        pick("temp_api", "temp_local").alias("temp"),
        pick("humidity_api", "humidity_local").alias("humidity"),
        pick("wind_speed_api", "wind_speed_local").alias("wind_speed"),
    )
