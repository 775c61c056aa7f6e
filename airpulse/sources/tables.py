"""Named tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def micros_timestamps(spark: SparkSession):
    """Write Parquet timestamps as TIMESTAMP_MICROS for the duration of a write.

    The session default (INT96) carries no min / max statistics, so later time
    filters could not skip row groups.
    """
    key = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
