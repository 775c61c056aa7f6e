"""Landed live-feed payloads: location listings and latest-value responses.

Payloads are parsed with ``from_json`` against a declared schema in which the
loosely typed fields are STRING: Spark then keeps a non-string value as its raw
JSON text, so a reading time that is sometimes text and sometimes an object can be
told apart and parsed a second time.  Fields that count only as text or only as a
number are VARIANT, which keeps their JSON type.  Results that cannot be used are not silently
lost: ``annotate_feed_results`` gives each its first broken rule, and the quarantine
lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.functions.exprs import finite_number, with_bound

REASON_NO_PARAMETER = "no_parameter"
REASON_NO_VALUE = "no_value"
REASON_BAD_TIME = "bad_time"
REASON_BAD_VALUE = "bad_value"

MEASUREMENT_COLUMNS = ("payload_id", "result_no", "location_id", "fetched_at", "timestamp", "parameter", "value")

_RESULTS_SCHEMA = (
    "struct<results: array<struct<parameter: variant, value: string, "
    "datetime: string, date: string, period: string>>>"
)
_TIME_OBJECT_SCHEMA = "struct<utc: string, local: string>"
_LISTING_SCHEMA = (
    "struct<results: array<struct<id: variant, name: variant, "
    "coordinates: struct<latitude: double, longitude: double>>>>"
)


def _is_json_container(text: Column) -> Column:
    return text.startswith("{") | text.startswith("[")


def _of_type(value: Column, json_type: str, cast: str) -> Column:
    """A VARIANT's value if it has the given JSON type, else NULL."""
    return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", cast))


def _present(text: Column) -> Column:
    """Present, non-null and non-empty: not NULL, empty text, empty object or empty array."""
    return text.isNotNull() & ~F.trim(text).isin("", "{}", "[]")


#: ISO text: a date, and after it perhaps a time, its seconds and an offset.
_ISO = r"(?i)^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[t ](\d{1,2}:\d{2})(:\d{2}(?:\.\d+)?)?)?\s*(z|[+-]\d{2}(?::?\d{2})?)?\s*$"
#: ISO text that needs nothing filled in.
_WHOLE_ISO = r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})$"


def parse_instant(text: Column) -> Column:
    """An instant from ISO text: with Z or an offset that instant, without one UTC; a date alone is its midnight.

    Seconds may be missing, the date may not.
    """
    part = lambda i, default: F.coalesce(F.nullif(F.regexp_extract(text, _ISO, i), F.lit("")), F.lit(default))
    whole = F.concat(part(1, ""), F.lit("T"), part(2, "00:00"), part(3, ":00"), part(4, "Z"))
    return F.when(text.rlike(_WHOLE_ISO), text.try_cast("timestamp")).when(text.rlike(_ISO), whole.try_cast("timestamp"))


def valid_json(payload: str) -> Column:
    """The payload if the whole text is one JSON value, else NULL.

    Spark's parsers stop after the first value; inside brackets they have to read on.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    return F.when(wrapped.isNotNull() & F.try_variant_get(wrapped, "$[1]", "string").isNull(), F.col(payload))


def feed_locations(payloads: DataFrame) -> DataFrame:
    """One row per listed location with a nonzero integer id.

    Names that are empty or no text become ``location_<id>``; coordinates may be NULL.  A payload that
    is not valid JSON gives no rows.
    """
    entries = payloads.select(
        "payload_id", "fetched_at", F.explode(F.from_json(valid_json("payload"), _LISTING_SCHEMA)["results"]).alias("_e")
    )
    with_id = entries.select(
        "payload_id",
        "fetched_at",
        _of_type(F.col("_e.id"), "BIGINT", "bigint").alias("location_id"),
        _of_type(F.col("_e.name"), "STRING", "string").alias("_name"),
        "_e",
    )
    name = F.col("_name")
    return with_id.where(F.col("location_id").isNotNull() & (F.col("location_id") != 0)).select(
        "payload_id",
        "fetched_at",
        "location_id",
        F.when(name.isNotNull() & (name != ""), name)
        .otherwise(F.concat(F.lit("location_"), F.col("location_id").cast("string")))
        .alias("station_name"),
        F.col("_e.coordinates.latitude").alias("lat"),
        F.col("_e.coordinates.longitude").alias("lon"),
    )


def feed_location_directory(locations: DataFrame) -> DataFrame:
    """Per location, name and coordinates from the most recent listing naming it.

    One partial aggregation: ``max`` of (fetched_at, payload_id, ...) picks the
    newest listing, the larger payload_id on a tie.
    """
    newest = F.max(F.struct("fetched_at", "payload_id", "station_name", "lat", "lon")).alias("_n")
    return locations.groupBy("location_id").agg(newest).select(
        "location_id",
        F.col("_n.station_name").alias("station_name"),
        F.col("_n.lat").alias("lat"),
        F.col("_n.lon").alias("lon"),
        F.col("_n.fetched_at").alias("listed_at"),
    )


def annotate_results(payloads: DataFrame) -> DataFrame:
    """Every result of the given payloads, parsed, with ``reason`` NULL when usable."""
    results = payloads.select(
        "payload_id",
        "location_id",
        "fetched_at",
        F.posexplode(F.from_json(valid_json("payload"), _RESULTS_SCHEMA)["results"]).alias("result_no", "_r"),
    )
    t1, t2, t3 = F.col("_r.datetime"), F.col("_r.date"), F.col("_r.period")
    raw_time = F.when(_present(t1), t1).when(_present(t2), t2).when(_present(t3), t3)
    # Each step is bound, since the reason and all later filters use the parsed values again.
    picked = with_bound(results, _param=_of_type(F.col("_r.parameter"), "STRING", "string"), _t=raw_time)
    is_object = F.col("_t").startswith("{")
    timed = with_bound(picked, _o=F.from_json(F.when(is_object, F.col("_t")), _TIME_OBJECT_SCHEMA))
    utc, local = F.col("_o.utc"), F.col("_o.local")
    text = F.when(is_object, F.when(_present(utc), utc).otherwise(local)).otherwise(F.col("_t"))
    texts = with_bound(timed, _text=text)
    time_text = F.when(~_is_json_container(F.col("_text")), F.col("_text"))
    parsed = with_bound(texts, timestamp=parse_instant(time_text), value=finite_number("_r.value"))
    reason = (
        F.when(F.col("_param").isNull() | (F.col("_param") == ""), F.lit(REASON_NO_PARAMETER))
        .when(F.col("_r.value").isNull(), F.lit(REASON_NO_VALUE))
        .when(F.col("timestamp").isNull(), F.lit(REASON_BAD_TIME))
        .when(F.col("value").isNull(), F.lit(REASON_BAD_VALUE))
    )
    return parsed.select(
        "payload_id",
        F.col("result_no").cast("int").alias("result_no"),
        "location_id",
        "fetched_at",
        "timestamp",
        F.lower("_param").alias("parameter"),
        "value",
        reason.alias("reason"),
    )


def annotate_feed_results(payloads: DataFrame) -> DataFrame:
    """Every result of every distinct payload, parsed, with ``reason`` NULL when usable.

    Payloads are hash-partitioned by payload_id and parsed there in parallel; the
    repeated deliveries are then dropped per (payload_id, result_no) within those
    partitions (no further shuffle).  Because the parse sits below that
    aggregation, a filter on ``reason`` cannot be pushed into it, so each result
    is parsed once whatever is selected afterwards.
    """
    n = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    parsed = annotate_results(payloads.repartition(n, "payload_id"))
    return parsed.dropDuplicates(["payload_id", "result_no"])


def feed_measurements(payloads: DataFrame) -> DataFrame:
    """One typed reading per usable result; each payload_id counts once."""
    return annotate_feed_results(payloads).where(F.col("reason").isNull()).select(*MEASUREMENT_COLUMNS)


def rejected_feed_readings(payloads: DataFrame) -> DataFrame:
    """Results that parsing drops, with the first rule each breaks."""
    return annotate_feed_results(payloads).where(F.col("reason").isNotNull()).select(
        "payload_id", "result_no", "location_id", "reason"
    )
