"""The hourly observation table built from the live feed, for places without station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import hour_floor
from airpulse.functions.ordering import checkpoint_dir
from airpulse.operators.enrich import coalesce_weather, join_weather
from airpulse.operators.stats import winsorize
from airpulse.operators.timeseries import densify_chunked, interpolate_gaps
from airpulse.plans.build import BUILD_COLUMNS, write_observations

#: Feed parameters and the columns that they fill.
SERIES = {p: p for p in config.POLLUTANTS} | {"temperature": "temp_local", "relativehumidity": "humidity_local"}


def feed_observations(located: DataFrame, weather: DataFrame | None = None) -> DataFrame:
    """The observation table from located feed readings.

    Readings of one instant are averaged first, then the instants of an hour, so a location
    that reports often weighs no more.  Locations of one name are one station, which stands
    where the one with the smallest id does.  Gaps are filled and display columns clipped as
    in the build from station files; city weather comes before the feed's own.
    """
    present = F.col("station_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    valid = (F.col("parameter") == "temperature") | (F.col("value") >= 0)
    usable = located.where(present & valid & F.col("parameter").isin(list(SERIES)))
    instants = usable.groupBy("station_id", "timestamp", "parameter").agg(
        F.avg("value").alias("value"), F.min(F.struct("location_id", "lat", "lon")).alias("place")
    )
    hours = instants.groupBy("station_id", hour_floor("timestamp").alias("timestamp")).agg(
        *[F.avg(F.when(F.col("parameter") == p, F.col("value"))).alias(c) for p, c in SERIES.items()], F.min("place").alias("place")
    )
    checkpoint_dir(located.sparkSession)
    hours = hours.checkpoint()
    places = hours.groupBy("station_id").agg(F.min("place").alias("place")).select("station_id", "place.lat", "place.lon")
    measures = list(SERIES.values())
    filled = interpolate_gaps(densify_chunked(hours.drop("place"), measures), measures)
    enriched = coalesce_weather(join_weather(filled.join(places, "station_id"), weather))
    table = enriched.select(*config.OBSERVATION_COLUMNS).checkpoint()
    return winsorize(table, config.POLLUTANTS, keep=list(config.OBSERVATION_COLUMNS)).select(*BUILD_COLUMNS)


def run_feed_build(spark: SparkSession, located: DataFrame, output_path: str, weather: DataFrame | None = None) -> DataFrame:
    """Replace the observation table at ``output_path`` with the one built from the feed; returns it, read back."""
    write_observations(feed_observations(located, weather), output_path)
    return spark.read.parquet(output_path)
