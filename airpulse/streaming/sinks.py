"""Exactly-once micro-batch sinks and readers for streaming jobs.

Each micro-batch is written to ``<table>/batch_id=<n>`` with overwrite, so a batch
replayed after a failure replaces its own earlier attempt instead of adding rows.
Together with the query checkpoint this gives exactly-once tables without a
transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.sources.tables import micros_timestamps


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def batch_tasks(spark: SparkSession) -> int:
    """Tasks that handle a micro-batch: enough for all cores, and few, since each writes its own files."""
    return 2 * spark.sparkContext.defaultParallelism


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    with micros_timestamps(df.sparkSession):
        df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def split_writer(
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing several tables derived from one micro-batch.

    The micro-batch is persisted once, so the source is read once for all outputs.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for table, derive in outputs.items():
                write_batch(derive(batch), table, batch_id)
        finally:
            batch.unpersist()

    return run


def _written(spark: SparkSession, table: str) -> DataFrame | None:
    """The table, or None while no batch has written to it; a damaged table raises."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_appended(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows appended by a stream (every micro-batch folder), or those of batches older than ``before``."""
    df = _written(spark, table)
    if df is None:
        return spark.createDataFrame([], schema)
    return (df if before is None else df.where(F.col("batch_id") < before)).drop("batch_id")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows written by a stream with the ``batch_id`` of their micro-batch; none while there is no table."""
    schema = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_upserted(spark: SparkSession, table: str, key: Sequence[str], schema: str) -> DataFrame:
    """Current rows of a stream written in update mode: per key, the newest batch's row.

    Each key appears in few batches (until its group settles), so the window per
    key is small.
    """
    df = _written(spark, table)
    if df is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")
