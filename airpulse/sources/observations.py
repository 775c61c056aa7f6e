"""The processed hourly observation table, as analytics read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpulse import config
from airpulse.functions.exprs import nan_columns_to_null, normalize_timezone, require_columns

REQUIRED = ("timestamp", "station_id")


def prepare_observations(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Check the key columns, read naive times as wall time in ``tz`` and NaN as NULL."""
    require_columns(df, REQUIRED, "observation table")
    return nan_columns_to_null(normalize_timezone(df, "timestamp", tz))


def read_observations(spark: SparkSession, path: str, tz: str = config.TIMEZONE) -> DataFrame:
    """Scan an observation table; fails clearly when it or a key column is missing."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        raise FileNotFoundError(f"observation table not found or unreadable: {path}") from exc
    return prepare_observations(df, tz)
