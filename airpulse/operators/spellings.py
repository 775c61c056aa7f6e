"""Station names that exports spell in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse import config


def plain_name(name: str) -> Column:
    """The name in lower case with single spaces between words, whatever white space it had."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def station_name_matches(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """(station_id, canonical_id, registered, hours, conflicting_hours) of every spelling.

    A spelling stands for the registered name equal to it, else for the only registered name
    alike to it, else for the alike spelling with the most hours among those without a
    registered name.  ``conflicting_hours`` are hours at which the spellings of one station
    report different values; without any they can be merged.  Readings are reduced to one row
    per spelling and hour, partly before the shuffle, so repeated lines change nothing.
    """
    values = F.struct(*config.RAW_MEASURES)
    hourly = readings.groupBy("station_id", "timestamp").agg(F.min(values).alias("low"), F.max(values).alias("high"))
    names = hourly.groupBy("station_id").agg(F.count(F.lit(1)).alias("hours")).withColumn("plain", plain_name("station_id"))
    known = sites.select(F.col("site_name").alias("known")).dropna().distinct()
    alike = known.groupBy(plain_name("known").alias("plain")).agg(F.min("known").alias("only"), F.count(F.lit(1)).alias("n"))
    named = names.join(known, F.col("station_id") == F.col("known"), "left").join(alike, "plain", "left")
    official = F.coalesce("known", F.when(F.col("n") == 1, F.col("only")))
    named = named.select("station_id", "hours", "plain", official.alias("official"))
    # Spellings with a registered name come last and never lead the others.
    most = Window.partitionBy("plain").orderBy(F.col("official").isNotNull(), F.desc("hours"), "station_id")
    named = named.select("station_id", "hours", F.coalesce("official", F.first("station_id").over(most)).alias("canonical_id"), F.col("official").isNotNull().alias("registered"))

    merged = hourly.join(named.select("station_id", "canonical_id"), "station_id").groupBy("canonical_id", "timestamp").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.collect_set("station_id").alias("spellings")
    )
    conflicts = merged.where(~F.col("low").eqNullSafe(F.col("high"))).select(F.explode("spellings").alias("station_id")).groupBy("station_id").agg(F.count(F.lit(1)).alias("conflicts"))
    return named.join(conflicts, "station_id", "left").select("station_id", "canonical_id", "registered", "hours", F.coalesce("conflicts", F.lit(0)).alias("conflicting_hours"))
