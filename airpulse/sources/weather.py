"""Landed city weather archive responses.

Each payload is one JSON response holding parallel ``hourly`` arrays.  They are
zipped into one row per hour; a payload whose arrays are missing or of unequal
length gives no rows, as a response that cannot be trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from airpulse import config
from airpulse.functions.exprs import finite_number
from airpulse.sources.feed import valid_json

WEATHER_ARRAYS = ("time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m")

_HOURLY_SCHEMA = StructType(
    [StructField("hourly", StructType([StructField(a, ArrayType(StringType())) for a in WEATHER_ARRAYS]))]
)

# Local wall time as the archive writes it: yyyy-mm-ddTHH:MM, optionally with seconds.
_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2}))?$"


def _wall_time(text, tz: str):
    def part(i: int):
        return F.regexp_extract(text, _TIME_PATTERN, i).try_cast("int")

    ok = text.rlike(_TIME_PATTERN)
    secs = F.coalesce(F.nullif(F.regexp_extract(text, _TIME_PATTERN, 6), F.lit("")).try_cast("int"), F.lit(0))
    return F.when(ok, F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), secs, F.lit(tz)))


def weather_payload_hours(payloads: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """One row per position of each payload's hourly arrays.

    Values that are null or not numeric become NULL; an entry whose time is not a
    valid local time drops that row only.
    """
    h = F.from_json(valid_json("payload"), _HOURLY_SCHEMA)["hourly"]
    arrays = {a: h[a] for a in WEATHER_ARRAYS}
    n = F.size(arrays["time"])
    complete = h.isNotNull() & F.forall(
        F.array(*[F.size(arrays[a]) for a in WEATHER_ARRAYS]), lambda s: s == n
    ) & F.forall(F.array(*[arrays[a].isNotNull() for a in WEATHER_ARRAYS]), lambda b: b)
    zipped = payloads.select(
        "payload_id",
        "fetched_at",
        F.when(complete, F.arrays_zip(*[arrays[a].alias(a) for a in WEATHER_ARRAYS])).alias("_z"),
    )
    rows = zipped.select("payload_id", "fetched_at", F.posexplode("_z").alias("position", "_e"))
    return rows.select(
        "payload_id",
        "fetched_at",
        F.col("position").cast("int"),
        _wall_time(F.col("_e.time"), tz).alias("timestamp"),
        finite_number(F.col("_e.temperature_2m")).alias("temp_api"),
        finite_number(F.col("_e.relative_humidity_2m")).alias("humidity_api"),
        finite_number(F.col("_e.wind_speed_10m")).alias("wind_speed_api"),
    ).where(F.col("timestamp").isNotNull())


def city_weather_hours(payloads: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """One weather row per hour: the one from the latest fetch (larger payload_id on a tie).

    Grows with the time span only (24 rows a day), whatever the network size.
    """
    hours = weather_payload_hours(payloads, tz)
    pick = F.max(
        F.struct(
            "fetched_at", "payload_id", "position", "temp_api", "humidity_api", "wind_speed_api"
        )
    ).alias("_w")
    return hours.groupBy("timestamp").agg(pick).select(
        "timestamp",
        F.col("_w.temp_api").alias("temp_api"),
        F.col("_w.humidity_api").alias("humidity_api"),
        F.col("_w.wind_speed_api").alias("wind_speed_api"),
        F.col("_w.payload_id").alias("payload_id"),
    )
