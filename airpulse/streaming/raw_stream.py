"""Continuous ingest of landed raw station rows.

Landed files are read as a stream with the declared all-text schema.  Each
micro-batch is parsed and split into readings and a quarantine of unusable lines.
A line may land again at any time: copies are dropped within the batch and, across
batches, when the tables are read, so no state has to expire and no late line is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpulse import config
from airpulse.sources.raw_rows import RAW_SCHEMA, annotate_raw_rows
from airpulse.streaming.sinks import batch_tasks, read_appended, split_writer

READINGS_SCHEMA = (
    "source_file string, line_no bigint, timestamp timestamp, station_id string, pm25 double, pm10 double, "
    "so2 double, no2 double, co double, o3 double, temp_local double, dewp_local double, wind_speed_local double"
)
QUARANTINE_SCHEMA = "source_file string, line_no bigint, reason string"


def raw_landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


LINE = ["source_file", "line_no"]


def parsed_lines(batch: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """The lines of a micro-batch, parsed by all cores: it may be a few files, each read by one task."""
    return annotate_raw_rows(batch.repartition(batch_tasks(batch.sparkSession), *LINE), tz)


def start_raw_readings_stream(
    spark: SparkSession,
    landing_dir: str,
    readings_table: str,
    quarantine_table: str,
    checkpoint: str,
    tz: str = config.TIMEZONE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; returns the running query (``availableNow`` stops when caught up)."""
    reading_cols = [c.split(" ")[0] for c in READINGS_SCHEMA.split(", ")]

    def readings(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("reason").isNull()).select(*reading_cols).dropDuplicates(LINE)

    def quarantine(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason").dropDuplicates(LINE)

    write_lines = split_writer({readings_table: readings, quarantine_table: quarantine})
    landed = raw_landing_stream(spark, landing_dir, max_files_per_trigger)
    writer = landed.writeStream.foreachBatch(lambda batch, batch_id: write_lines(parsed_lines(batch, tz), batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_raw_readings(spark: SparkSession, readings_table: str) -> DataFrame:
    return read_appended(spark, readings_table, READINGS_SCHEMA).dropDuplicates(LINE)


def read_raw_quarantine(spark: SparkSession, quarantine_table: str) -> DataFrame:
    return read_appended(spark, quarantine_table, QUARANTINE_SCHEMA).dropDuplicates(LINE)
