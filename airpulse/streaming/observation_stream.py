"""Continuous upkeep of the hourly observation table as station files land.

The table is kept in parts: four weeks of one station.  A micro-batch adds its readings, then
finds the parts whose rows come out differently: those with new readings, those that a
station's longer span now covers, and those where a gap reaches in from a neighbouring part.
Only these are filled and written anew, so a late file costs its own station's weeks.

Below one folder, every micro-batch adds to these tables under its own number: ``readings``
(station-hours as they landed), ``spans`` (what a station's readings of a part give to other
parts), ``changed`` (the parts to fill anew) and ``observations``.  Last it lists the written
parts in ``current``; the newest version listed counts.  A batch that is replayed after a
failure starts from what was listed before it, so nothing is lost or counted twice, and readers
see whole batches only.  Older versions stay on disk.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpulse import config
from airpulse.functions.exprs import MICROS_PER_HOUR
from airpulse.functions.ordering import checkpoint_dir
from airpulse.operators.timeseries import grid_hours, interpolate_gaps, station_chunks, unique_station_hours
from airpulse.plans.build import observation_rows
from airpulse.sources.raw_rows import READING_COLUMNS
from airpulse.sources.tables import micros_timestamps
from airpulse.streaming.raw_stream import LINE, QUARANTINE_SCHEMA, parsed_lines, raw_landing_stream
from airpulse.streaming.sinks import batch_path, batch_tasks, read_appended, read_batches, write_batch

#: Hours that a station's series is cut by.  Fixed for the life of a table.
PART_HOURS = 28 * 24

PART = ["station_id", "period"]
MEASURES = config.RAW_MEASURES
READINGS_SCHEMA = "timestamp timestamp, station_id string, " + ", ".join(f"{m} double" for m in MEASURES)
KNOWN = "struct<at:timestamp,value:double>"
SPANS_SCHEMA = "station_id string, period bigint, first timestamp, last timestamp, n bigint, " + ", ".join(f"first_{m} {KNOWN}, last_{m} {KNOWN}" for m in MEASURES)
CURRENT_SCHEMA = "station_id string, period bigint, state bigint"
OBSERVATIONS_SCHEMA = ", ".join(f"{c} {({'timestamp': 'timestamp', 'station_id': 'string'}).get(c, 'double')}" for c in config.OBSERVATION_COLUMNS)


def _period() -> Column:
    return F.floor(F.unix_micros("timestamp") / F.lit(PART_HOURS * MICROS_PER_HOUR)).cast("bigint").alias("period")


def _readings(spark: SparkSession, folder: str, batch_id: int, parts: DataFrame) -> DataFrame:
    """All readings of the given parts up to this micro-batch, one a station-hour; reads only their periods."""
    periods = [r.period for r in parts.select("period").distinct().toLocalIterator()]
    every = read_batches(spark, f"{folder}/readings", f"{READINGS_SCHEMA}, period bigint")
    near = every.where((F.col("batch_id") <= batch_id) & F.col("period").isin(periods)).join(parts.select(*PART), PART, "left_semi")
    return unique_station_hours(near.select(*READING_COLUMNS), MEASURES)


def _spans(readings: DataFrame) -> DataFrame:
    """Per station and part: first and last reading, and first and last known value of each measure."""
    known = lambda m: F.when(F.col(m).isNotNull(), F.struct(F.col("timestamp").alias("at"), F.col(m).alias("value")))
    return readings.groupBy("station_id", _period()).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"),
        *[f(known(m)).alias(f"{side}_{m}") for m in MEASURES for f, side in ((F.min, "first"), (F.max, "last"))],
    )


def _outlook(spans: DataFrame) -> DataFrame:
    """Every part of each station's span, with all that its rows depend on from outside the part.

    ``before_<m>`` is the last value known earlier, if the fill after it can reach in;
    ``after_<m>`` the first one known later, if hours of this part are filled towards it.
    ``state`` changes whenever rows of the part may come out differently.
    """
    # A later version of a span only adds readings, so the widest values are the newest.
    spans = spans.groupBy(*PART).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("n").alias("n"),
        *[f(f"{side}_{m}").alias(f"{side}_{m}") for m in MEASURES for f, side in ((F.min, "first"), (F.max, "last"))],
    )
    bounds = spans.groupBy("station_id").agg(F.min("first").alias("_first"), F.max("last").alias("_last"))
    chunks = station_chunks(bounds, PART_HOURS).withColumnRenamed("_chunk", "period")
    rows = chunks.join(spans, PART, "left")
    earlier = Window.partitionBy("station_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("station_id").orderBy("period").rowsBetween(1, Window.unboundedFollowing)
    hour, part = F.lit(MICROS_PER_HOUR), F.lit(PART_HOURS * MICROS_PER_HOUR)
    start, end = F.col("period") * part, (F.col("period") + 1) * part
    rows = rows.select(
        "*", *[F.last(f"last_{m}", ignorenulls=True).over(earlier).alias(f"before_{m}") for m in MEASURES],
        *[F.first(f"first_{m}", ignorenulls=True).over(later).alias(f"after_{m}") for m in MEASURES],
    )
    reach = {f"before_{m}": F.when(F.unix_micros(f"before_{m}.at") + config.INTERPOLATION_LIMIT * hour >= start, F.col(f"before_{m}")) for m in MEASURES}
    rows = rows.withColumns(reach)
    open_end = lambda m: F.unix_micros(F.coalesce(f"last_{m}.at", f"before_{m}.at")) + hour < end
    rows = rows.withColumns({f"after_{m}": F.when(open_end(m), F.col(f"after_{m}")) for m in MEASURES})
    first, last = F.unix_micros("_first"), F.unix_micros("_last")
    outside = [F.col(f"{side}_{m}") for m in MEASURES for side in ("before", "after")]
    state = F.xxhash64(F.greatest(first, start), F.least(last, end), F.pmod(first, hour), F.coalesce("n", F.lit(0)), *[c[x] for c in outside for x in ("at", "value")],
                       *[F.isnull(c) for c in outside])
    return rows.select(*PART, "_first", "_last", *outside, state.alias("state"))


def _filled_hours(parts: DataFrame, readings: DataFrame) -> DataFrame:
    """The hourly grid of the given parts (rows of ``_outlook``) with short gaps filled."""
    chunks = parts.withColumnRenamed("period", "_chunk")
    grid = grid_hours(chunks.select("station_id", "_first", "_last", "_chunk"), PART_HOURS)
    hourly = grid.join(readings, ["station_id", "timestamp"], "left")
    outside = chunks.select("station_id", "_chunk", *[f"{side}_{m}" for m in MEASURES for side in ("before", "after")])
    return interpolate_gaps(hourly, MEASURES, outside=outside)


def update_observations(new: DataFrame, folder: str, batch_id: int, sites: DataFrame, weather: DataFrame | None) -> None:
    """Take the readings of one micro-batch into the tables below ``folder``.

    Readings that are there already change nothing; a different reading for a known
    station-hour fails the batch.
    """
    spark = new.sparkSession
    with micros_timestamps(spark):
        shared = new.withColumn("period", _period()).hint("rebalance", "period", "station_id")
        shared.write.mode("overwrite").partitionBy("period").parquet(batch_path(f"{folder}/readings", batch_id))
    landed = read_batches(spark, f"{folder}/readings", f"{READINGS_SCHEMA}, period bigint").where(F.col("batch_id") == batch_id).select(*PART).distinct()
    write_batch(_spans(_readings(spark, folder, batch_id, landed)), f"{folder}/spans", batch_id)

    spans = read_batches(spark, f"{folder}/spans", SPANS_SCHEMA).where(F.col("batch_id") <= batch_id)
    outlook = _outlook(spans.join(landed.select("station_id").distinct(), "station_id", "left_semi"))
    listed = read_batches(spark, f"{folder}/current", CURRENT_SCHEMA).where(F.col("batch_id") < batch_id)
    before = listed.groupBy(*PART).agg(F.max_by("state", "batch_id").alias("_state"))
    differs = outlook.join(before, PART, "left").where(~F.col("state").eqNullSafe(F.col("_state"))).drop("_state")
    write_batch(differs, f"{folder}/changed", batch_id)

    changed = spark.read.parquet(batch_path(f"{folder}/changed", batch_id))
    filled = _filled_hours(changed, _readings(spark, folder, batch_id, changed))
    # One row an hour for all stations, so the weather is small beside the readings.
    rows = observation_rows(filled, sites, None if weather is None else F.broadcast(weather))
    write_batch(rows.withColumn("period", _period()).coalesce(batch_tasks(spark)), f"{folder}/observations", batch_id)
    write_batch(changed.select(*PART, "state"), f"{folder}/current", batch_id)


def start_observation_stream(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    checkpoint: str,
    sites: DataFrame,
    weather: DataFrame | None = None,
    tz: str = config.TIMEZONE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the observation table below ``folder`` up to date with the files in ``landing_dir``.

    ``weather`` is the city weather by hour (``city_weather_hours``).  Unusable lines go to
    the table ``quarantine`` beside it.  The result does not depend on the order in which
    files land, on repeats or on how they are grouped; two different readings for one
    station-hour stop the query.
    """
    checkpoint_dir(spark)
    folder = folder.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        lines = parsed_lines(batch, tz).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = lines.where("reason is not null").select("source_file", "line_no", "reason").dropDuplicates(LINE)
            write_batch(rejected, f"{folder}/quarantine", batch_id)
            update_observations(lines.where("reason is null").select(*READING_COLUMNS), folder, batch_id, sites, weather)
        finally:
            lines.unpersist()

    writer = raw_landing_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_observation_table(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table as of the last finished micro-batch."""
    folder = folder.rstrip("/")
    newest = read_batches(spark, f"{folder}/current", CURRENT_SCHEMA).groupBy(*PART).agg(F.max("batch_id").alias("batch_id"))
    every = read_batches(spark, f"{folder}/observations", f"{OBSERVATIONS_SCHEMA}, period bigint")
    return every.join(newest, [*PART, "batch_id"], "left_semi").select(*config.OBSERVATION_COLUMNS)


def read_observation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, reason) of the lines that could not be used, once each."""
    return read_appended(spark, f"{folder.rstrip('/')}/quarantine", QUARANTINE_SCHEMA).dropDuplicates(LINE)
