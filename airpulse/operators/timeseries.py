"""Per-station hourly series: duplicate checks, the hourly grid, gap interpolation and
daily means.

Station series are processed in fixed chunks of ``SERIES_CHUNK_HOURS`` so that a
station with a very long or very busy history is spread over many tasks instead of
one; only small per-chunk summaries travel along a station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import (
    MICROS_PER_HOUR,
    local_day,
    nan_to_null,
    present_columns,
)

def _measures(df: DataFrame, measures: Sequence[str] | None) -> list[str]:
    return present_columns(df, measures if measures is not None else config.RAW_MEASURES)


def duplicate_station_hours(readings: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Station-hours carried by two or more rows, with the number of distinct readings.

    Two partial aggregations: copies collapse map-side before any shuffle.
    """
    cols = _measures(readings, measures)
    per_reading = readings.groupBy("station_id", "timestamp", *cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_reading.groupBy("station_id", "timestamp")
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_readings"))
        .where(F.col("row_count") >= 2)
        .select(
            "station_id",
            "timestamp",
            F.col("row_count").cast("bigint"),
            F.col("distinct_readings").cast("bigint"),
        )
    )


def unique_station_hours(readings: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """One row per station-hour; identical repeats count once, conflicting ones fail the job.

    ``min`` and ``max`` of the measure tuple agree exactly when every copy is equal
    (NULL equal to NULL), so one partial aggregation both deduplicates and checks.
    """
    cols = _measures(readings, measures)
    tup = F.struct(*[F.col(c) for c in cols])
    grouped = readings.groupBy("station_id", "timestamp").agg(F.min(tup).alias("_lo"), F.max(tup).alias("_hi"))
    conflict = F.raise_error(
        F.concat(
            F.lit("conflicting readings for station '"),
            F.col("station_id"),
            F.lit("' at "),
            F.col("timestamp").cast("string"),
            F.lit(" UTC"),
        )
    )
    checked = grouped.withColumn("_lo", F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_lo")).otherwise(conflict))
    return checked.select("station_id", "timestamp", *[F.col("_lo")[c].alias(c) for c in cols])


def _chunk(ts: Column, chunk_hours: int) -> Column:
    span = chunk_hours * MICROS_PER_HOUR
    return F.floor(F.unix_micros(ts) / F.lit(span)).cast("bigint")


def hourly_grid(
    readings: DataFrame,
    chunk_hours: int = config.SERIES_CHUNK_HOURS,
) -> DataFrame:
    """(station_id, timestamp) for every whole hour from each station's first to last reading.

    Station bounds are one partial aggregation.  The grid is generated per
    (station, chunk) after a repartition on both, so generation is spread over tasks.
    """
    bounds = readings.groupBy("station_id").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return grid_hours(station_chunks(bounds, chunk_hours), chunk_hours)


def station_chunks(bounds: DataFrame, chunk_hours: int) -> DataFrame:
    """A row for every ``_chunk`` between a station's ``_first`` and ``_last`` instant."""
    first, last = _chunk(F.col("_first"), chunk_hours), _chunk(F.col("_last"), chunk_hours)
    return bounds.select("station_id", "_first", "_last", F.explode(F.sequence(first, last)).alias("_chunk"))


def grid_hours(chunks: DataFrame, chunk_hours: int) -> DataFrame:
    """(station_id, timestamp, _chunk) for the hours of the given rows of ``station_chunks``."""
    spark = chunks.sparkSession
    chunk_us = chunk_hours * MICROS_PER_HOUR
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    chunks = chunks.repartition(partitions, "station_id", "_chunk")
    lo = F.greatest(F.col("_first"), F.timestamp_micros(F.col("_chunk") * F.lit(chunk_us)))
    hi = F.least(F.col("_last"), F.timestamp_micros((F.col("_chunk") + 1) * F.lit(chunk_us) - 1))
    # Hours are counted from the station's first reading, so grids keep its minute offset.
    first_us = F.unix_micros("_first")
    k_lo = F.ceil((F.unix_micros(lo) - first_us) / F.lit(MICROS_PER_HOUR))
    k_hi = F.floor((F.unix_micros(hi) - first_us) / F.lit(MICROS_PER_HOUR))
    grid = chunks.select(
        "station_id",
        "_first",
        "_chunk",
        F.explode(F.sequence(k_lo.cast("bigint"), k_hi.cast("bigint"))).alias("_k"),
    )
    return grid.select(
        "station_id",
        F.timestamp_micros(first_us + F.col("_k") * F.lit(MICROS_PER_HOUR)).alias("timestamp"),
        "_chunk",
    )


def densify_hourly(
    readings: DataFrame,
    measures: Sequence[str] | None = None,
    chunk_hours: int = config.SERIES_CHUNK_HOURS,
) -> DataFrame:
    """Each station's readings on a complete hourly grid; hours without a reading are NULL.

    Identical repeats of a station-hour count once; conflicting repeats fail the job.
    """
    return densify_chunked(readings, measures, chunk_hours).drop("_chunk")


def densify_chunked(
    readings: DataFrame,
    measures: Sequence[str] | None = None,
    chunk_hours: int = config.SERIES_CHUNK_HOURS,
) -> DataFrame:
    """``densify_hourly`` keeping the ``_chunk`` column the grid was generated by.

    Interpolation partitions by (station_id, _chunk); keeping the column lets Spark
    reuse the grid's partitioning when the readings side is broadcast.
    """
    cols = _measures(readings, measures)
    unique = unique_station_hours(readings, cols)
    grid = hourly_grid(unique, chunk_hours)
    return grid.join(unique, ["station_id", "timestamp"], "left").select("timestamp", "station_id", *cols, "_chunk")


def _known_outside(with_known: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per chunk, the last known value of each measure before it and the first one after it."""
    part = ("station_id", "_chunk")
    # Per-chunk summaries (first and last known value): a few rows per station-week.
    summary = with_known.groupBy(*part).agg(
        *[F.max(f"_k_{c}").alias(f"_lt_{c}") for c in cols],
        *[F.max_by(c, f"_k_{c}").alias(f"_lv_{c}") for c in cols],
        *[F.min(f"_k_{c}").alias(f"_ft_{c}") for c in cols],
        *[F.min_by(c, f"_k_{c}").alias(f"_fv_{c}") for c in cols],
    )
    earlier = Window.partitionBy("station_id").orderBy(F.col("_chunk").asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later = Window.partitionBy("station_id").orderBy(F.col("_chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return summary.select(
        *part,
        *[F.last(f"_lt_{c}", ignorenulls=True).over(earlier).alias(f"_cpt_{c}") for c in cols],
        *[F.last(f"_lv_{c}", ignorenulls=True).over(earlier).alias(f"_cpv_{c}") for c in cols],
        *[F.last(f"_ft_{c}", ignorenulls=True).over(later).alias(f"_cnt_{c}") for c in cols],
        *[F.last(f"_fv_{c}", ignorenulls=True).over(later).alias(f"_cnv_{c}") for c in cols],
    )


def interpolate_gaps(
    hourly: DataFrame,
    measures: Sequence[str] | None = None,
    limit: int = config.INTERPOLATION_LIMIT,
    chunk_hours: int = config.SERIES_CHUNK_HOURS,
    outside: DataFrame | None = None,
) -> DataFrame:
    """Time-linear fill of the first ``limit`` hours of every interior gap, per station.

    Input is a dense hourly grid (``densify_hourly``), so rows are hours.  Each row
    needs the last known value before it and the first known value after it.  They
    are found inside the row's chunk with running windows, and across chunks from
    per-chunk summaries (first and last known value), carried along each station
    over chunk rows only.  Known values never change; leading and trailing gaps
    stay NULL.

    For a grid that holds only some chunks of a station, ``outside`` gives the known values
    around each: ``before_<measure>`` and ``after_<measure>``, structs of ``at`` and ``value``.
    """
    cols = _measures(hourly, measures)
    if not cols:
        return hourly
    ts = F.col("timestamp")
    with_chunk = hourly if "_chunk" in hourly.columns else hourly.withColumn("_chunk", _chunk(ts, chunk_hours))
    part = ("station_id", "_chunk")
    up = Window.partitionBy(*part).orderBy(ts.asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*part).orderBy(ts.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Per measure: the time of the row when its value is known, else NULL.
    with_known = with_chunk.select("*", *[F.when(F.col(c).isNotNull(), ts).alias(f"_k_{c}") for c in cols])
    local = with_known.select(
        "station_id",
        "timestamp",
        "_chunk",
        *[F.col(c) for c in cols],
        *[F.last(f"_k_{c}", ignorenulls=True).over(up).alias(f"_pt_{c}") for c in cols],
        *[F.last(c, ignorenulls=True).over(up).alias(f"_pv_{c}") for c in cols],
        *[F.last(f"_k_{c}", ignorenulls=True).over(down).alias(f"_nt_{c}") for c in cols],
        *[F.last(c, ignorenulls=True).over(down).alias(f"_nv_{c}") for c in cols],
    )

    if outside is None:
        carry = _known_outside(with_known, cols)
    else:
        given = {"_cpt": "before_{}.at", "_cpv": "before_{}.value", "_cnt": "after_{}.at", "_cnv": "after_{}.value"}
        carry = outside.select(*part, *[F.col(field.format(c)).alias(f"{name}_{c}") for c in cols for name, field in given.items()])
    joined = local.join(carry, list(part), "left")

    def filled(c: str) -> Column:
        inside_prev, inside_next = F.col(f"_pt_{c}").isNotNull(), F.col(f"_nt_{c}").isNotNull()
        t0 = F.when(inside_prev, F.col(f"_pt_{c}")).otherwise(F.col(f"_cpt_{c}"))
        v0 = F.when(inside_prev, F.col(f"_pv_{c}")).otherwise(F.col(f"_cpv_{c}"))
        t1 = F.when(inside_next, F.col(f"_nt_{c}")).otherwise(F.col(f"_cnt_{c}"))
        v1 = F.when(inside_next, F.col(f"_nv_{c}")).otherwise(F.col(f"_cnv_{c}"))
        us = F.unix_micros
        slope = (v1 - v0) / (us(t1) - us(t0)).cast("double")
        line = v0 + slope * (us(ts) - us(t0)).cast("double")
        in_reach = (us(ts) - us(t0)) <= F.lit(limit * MICROS_PER_HOUR)
        return (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(t0.isNotNull() & t1.isNotNull() & in_reach, line)
            .alias(c)
        )

    return joined.select("timestamp", "station_id", *[filled(c) for c in cols])


def station_daily_means(df: DataFrame, pollutant: str = "pm25", tz: str = config.TIMEZONE) -> DataFrame:
    """Mean per station and local day; days inside a station's span without values are NULL."""
    day = local_day("timestamp", tz)
    daily = df.groupBy("station_id", day.alias("day")).agg(F.avg(nan_to_null(pollutant)).alias(pollutant))
    following = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    until = daily.where(F.col("day").isNotNull()).withColumn("_until", F.coalesce(F.date_sub(following, 1), F.col("day")))
    filled = until.withColumn("_day", F.explode(F.sequence("day", "_until")))
    return filled.select("station_id", F.col("_day").alias("day"), F.when(F.col("_day") == F.col("day"), F.col(pollutant)).alias(pollutant))


def city_daily_means(df: DataFrame, pollutant: str = "pm25", tz: str = config.TIMEZONE) -> DataFrame:
    """Unweighted mean of station daily means per local day; days with none are absent."""
    long = city_daily_means_long(df, [pollutant], tz)
    return long.select("day", F.col("value").alias(pollutant))


def city_daily_means_long(
    df: DataFrame, pollutants: Sequence[str] | None = None, tz: str = config.TIMEZONE
) -> DataFrame:
    """(pollutant, day, value, stations) for several pollutants from one scan.

    Station-day means come from one aggregation over all pollutants; the city level
    is a second aggregation over station-day rows (stations x days x pollutants).
    """
    cols = present_columns(df, pollutants if pollutants is not None else config.POLLUTANTS)
    if not cols:
        return df.sparkSession.createDataFrame([], "pollutant string, day date, value double, stations bigint")
    day = local_day("timestamp", tz)
    station_day = df.groupBy("station_id", day.alias("day")).agg(
        *[F.avg(nan_to_null(c)).alias(c) for c in cols]
    )
    long = station_day.select(
        "station_id",
        "day",
        F.inline(F.array(*[F.struct(F.lit(c).alias("pollutant"), F.col(c).alias("mean")) for c in cols])),
    ).where(F.col("mean").isNotNull())
    return long.groupBy("pollutant", "day").agg(
        F.avg("mean").alias("value"), F.count(F.lit(1)).cast("bigint").alias("stations")
    )
