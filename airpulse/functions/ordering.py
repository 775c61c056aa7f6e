"""Distributed row numbering and small-table helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so it must be
    a location every executor reaches (HDFS, object store, shared mount).
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session: its own scratch folder is shared by all its threads.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airpulse-"))
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job output"
    )


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number rows from 1 in a global order, without funnelling them into one task.

    The rows are range-partitioned and sorted by ``order``; each row's id inside its
    partition is frozen by a reliable checkpoint, then per-partition counts (one row
    per partition) give each partition's offset.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rowid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_rowid").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_first", "_offset")
    )
    # One row per partition, so the broadcast is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_rowid") - F.col("_first") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_part", "_rowid", "_first", "_offset")


def with_running_total(df: DataFrame, order: list[Column], weight: str, name: str = "before") -> DataFrame:
    """Adds ``name``: the sum of ``weight`` over all rows before this one in a global order.

    Like ``with_position``, the rows are range-partitioned and sorted, frozen by a
    checkpoint, summed inside each range partition (one bounded task each) and
    offset by the totals of the earlier partitions (one row per partition).
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rowid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_part").orderBy("_rowid").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.sum(weight).alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
        .select("_part", "_offset")
    )
    summed = tagged.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    out = summed.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_inside"))
    return out.drop("_part", "_rowid", "_offset", "_inside")


def small_position(df: DataFrame, *order: Column, name: str = "position", dtype: str = "bigint") -> DataFrame:
    """``row_number`` over one global window, for results bounded by stations or days."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(dtype))


def unpivot_rows(structs: list[Column]) -> Column:
    """``inline`` argument turning one row of structs into one row per struct."""
    return F.inline(F.array(*structs))
