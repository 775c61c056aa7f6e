"""Data-quality reports: sensor completeness, raw export landing, live-feed delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import local_day, nan_to_null, present_columns
from airpulse.sources.raw_rows import annotate_raw_rows

# Sketch accuracy for delay quantiles: rank error at most n / accuracy per location.
DELAY_ACCURACY = 10_000


def station_data_completeness(
    df: DataFrame, pollutants: Sequence[str] | None = None, tz: str = config.TIMEZONE
) -> DataFrame:
    """Per station, pollutant and local day: table hours, hours with a value and their share.

    One partial aggregation per (station, day) over all pollutants, then unpivoted;
    a failing sensor shows as a low share before it distorts daily means.
    """
    cols = present_columns(df, pollutants if pollutants is not None else config.POLLUTANTS)
    day = local_day("timestamp", tz)
    per_day = df.groupBy("station_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("_hours"), *[F.count(nan_to_null(c)).alias(c) for c in cols]
    )
    rows = [
        F.struct(F.lit(c).alias("pollutant"), F.col(c).cast("bigint").alias("valued_hours")) for c in cols
    ]
    long = per_day.select("station_id", "day", F.col("_hours").cast("bigint").alias("hours"), F.inline(F.array(*rows)))
    return long.select(
        "station_id",
        "pollutant",
        "day",
        "hours",
        "valued_hours",
        (F.col("valued_hours") / F.col("hours")).alias("completeness"),
    )


def raw_file_landing_report(raw: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Per raw export file: rows landed, distinct lines, repeated copies, kept and quarantined lines.

    Lines are first reduced to one row per (source_file, line_no) by a partial
    aggregation that also counts copies, then summed per file.
    """
    annotated = annotate_raw_rows(raw, tz)
    lines = annotated.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("reason", ignorenulls=False).alias("reason")
    )
    return lines.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("rows_landed"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("kept_lines"),
        F.count_if(F.col("reason") == "missing_station").cast("bigint").alias("missing_station_lines"),
        F.count_if(F.col("reason") == "invalid_time").cast("bigint").alias("invalid_time_lines"),
    )


def feed_landing_delay(measurements: DataFrame) -> DataFrame:
    """Per feed location: readings, median / 95th-percentile / largest landing delay in minutes,
    and readings landing more than a day after their time.

    Delay quantiles come from a fixed-size sketch per location (``percentile_approx``),
    so a location holding a large share of all readings needs bounded memory.
    """
    delay = (F.unix_micros("fetched_at") - F.unix_micros("timestamp")) / F.lit(60_000_000.0)
    return (
        measurements.select("location_id", delay.alias("_d"))
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("readings"),
            F.percentile_approx("_d", [0.5, 0.95], DELAY_ACCURACY).alias("_q"),
            F.max("_d").alias("max_delay_minutes"),
            F.count_if(F.col("_d") > 24 * 60).cast("bigint").alias("late_readings"),
        )
        .select(
            "location_id",
            "readings",
            F.col("_q")[0].alias("p50_delay_minutes"),
            F.col("_q")[1].alias("p95_delay_minutes"),
            "max_delay_minutes",
            "late_readings",
        )
    )
