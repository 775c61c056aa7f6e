"""Landed raw station exports: reading, parsing and the quarantine of bad lines.

A raw row is one line of an hourly station export with every value still text.
Parsing turns local date parts into an instant, numbers into DOUBLEs and sensor
error codes into NULL.  Lines without a station or a valid time are dropped from
the readings and listed, with a reason, in the quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from airpulse import config
from airpulse.functions.exprs import decimal_number, finite, finite_number, whole, with_bound
from airpulse.functions.ordering import checkpoint_dir

# Text columns of a landed raw export, as the landing tables name them.
RAW_TEXT_COLUMNS = (
    "year", "month", "day", "hour", "pm2_5", "pm10", "so2", "no2", "co", "o3",
    "temp", "pres", "dewp", "rain", "wd", "wspm", "station",
)

RAW_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in RAW_TEXT_COLUMNS]
    + [StructField("landed_at", TimestampType())]
)

READING_COLUMNS = ("timestamp", "station_id") + config.RAW_MEASURES

REASON_MISSING_STATION = "missing_station"
REASON_INVALID_TIME = "invalid_time"


def check_raw_columns(columns: Sequence[str]) -> None:
    """Fail when a key column of the raw export is absent."""
    have = {c.lower() for c in columns}
    missing = [c for c in config.RAW_KEY_COLUMNS if c not in have]
    if missing:
        raise ValueError(f"station rows lack the key columns {missing}")


def read_raw_rows(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw rows (Parquet) under a declared all-text schema, aligned by name.

    Columns a landing lacks come back NULL; the key columns must exist.
    """
    check_raw_columns(spark.read.parquet(path).columns)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_station_csv(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Raw rows of station CSV exports: a folder's files, or the files named.

    Of a folder with ``PRSA_Data_*.csv`` files only those are read, else every ``*.csv``.  Each
    file's columns are matched by its own header, so their order may differ; a measure that a
    file lacks is NULL for its lines.  ``line_no`` counts a file's lines from 1, its header
    included.  Fails without any file, and names the files that lack a key column.

    Lines are numbered from the first line of each file block, so no file is read by one
    task.  A line end inside quotes is not supported.
    """
    checkpoint_dir(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    for pattern in ("PRSA_Data_*.csv", "*.csv"):
        if not spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(paths).select("path").isEmpty():
            break
    else:
        raise FileNotFoundError(f"no station CSV under {paths}")
    lines = spark.read.option("pathGlobFilter", pattern).text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.monotonically_increasing_id().alias("id"),
    )
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.min_by("value", "id").alias("head"))
    clean = lambda name: F.lower(F.btrim(name, F.lit('" \t\ufeff')))
    blocks = blocks.select(
        "file", "block", (F.sum("n").over(in_file) - F.col("n") - F.col("first") + 1).alias("offset"),
        F.transform(F.split(F.first("head").over(in_file), ","), clean).alias("names"),
    ).checkpoint()
    name = F.element_at(F.split("file", "/"), -1)
    name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    lacking = F.array_except(F.array(*map(F.lit, config.RAW_KEY_COLUMNS)), "names")
    odd = blocks.where("block = 0").select(name.alias("file"), lacking.alias("lacking")).where("size(lacking) > 0").orderBy("file").limit(20).collect()
    if odd:
        raise ValueError("station CSV files lack key columns: " + "; ".join(f"{r.file} lacks {', '.join(r.lacking)}" for r in odd))
    # Where each column stands is worked out once per block; a line then only picks its cells.
    headers = {c: ("pm2.5", "pm2_5", "pm25") if c == "pm2_5" else (c,) for c in RAW_TEXT_COLUMNS}
    wanted = [(c, header) for c in RAW_TEXT_COLUMNS for header in headers[c]]
    position = lambda header: F.nullif(F.array_position("names", header), F.lit(0)).cast("int") - 1
    places = blocks.select("file", "block", "offset", F.array(*[position(header) for _, header in wanted]).alias("places"))
    width = blocks.agg(F.max(F.size("names"))).first()[0]
    cells = F.from_csv("value", F.lit(", ".join(f"c{i} string" for i in range(width))), {"escape": '"'})
    parsed = lines.join(places, ["file", "block"]).select(
        name.alias("source_file"), (F.col("id") + F.col("offset")).alias("line_no"), "landed_at", "places", "value"
    ).where((F.col("line_no") > 1) & (F.trim("value") != ""))
    cut = with_bound(parsed, cells=cells)
    row = F.array(*[F.col(f"cells.c{i}") for i in range(width)])
    picked = with_bound(cut.withColumn("row", row), picked=F.transform("places", lambda p: F.get("row", p)))
    values = {c: [F.col("picked")[i] for i, (column, _) in enumerate(wanted) if column == c] for c in RAW_TEXT_COLUMNS}
    return picked.select("source_file", "line_no", *[F.coalesce(*v).alias(c) for c, v in values.items()], "landed_at")


def canonical_raw(raw: DataFrame) -> DataFrame:
    """Rename export headers (any case, ``PM2.5`` or ``pm2_5``) to the landing names."""
    renames = {}
    for c in raw.columns:
        key = c.lower()
        if key in ("pm2.5", "pm25"):
            renames[c] = "pm2_5"
        elif key in RAW_TEXT_COLUMNS and c != key:
            renames[c] = key
    return raw.withColumnsRenamed(renames) if renames else raw


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; absent columns become NULL and duplicates stay."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def _text(raw: DataFrame, name: str) -> Column:
    return F.col(name) if name in raw.columns else F.lit(None).cast("string")


#: Columns that hold a reading's local time, and the landed columns of measures with another name.
TIME_PARTS = ("year", "month", "day", "hour")
MEASURE_TEXTS = {"pm25": "pm2_5", "temp_local": "temp", "dewp_local": "dewp", "wind_speed_local": "wspm"}


def _instant(parts: Sequence[Column], tz: str) -> Column:
    y, m, d, h = map(whole, parts)
    midnight = F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0), F.lit(tz))
    return F.when(h.isNotNull(), midnight + F.make_dt_interval(F.lit(0), h))


def _measure(name: str, number: Column) -> Column:
    return (F.when(number >= 0, number) if name in config.NON_NEGATIVE_RAW else number).alias(name)


def raw_timestamp(raw: DataFrame, tz: str) -> Column:
    """Local midnight of year-month-day plus ``hour`` hours, so hour 24 is the next midnight."""
    return _instant([finite_number(_text(raw, c)) for c in TIME_PARTS], tz)


def raw_measures(raw: DataFrame) -> list[Column]:
    """The nine measures as DOUBLEs: non-numbers NULL, negative pollutants and wind NULL."""
    return [_measure(name, finite_number(_text(raw, MEASURE_TEXTS.get(name, name)))) for name in config.RAW_MEASURES]


def annotate_raw_rows(raw: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Every raw row parsed, with ``reason`` NULL for kept lines, else why it is dropped."""
    check_raw_columns(raw.columns)
    raw = canonical_raw(raw)
    lineage = [c for c in ("source_file", "line_no", "landed_at") if c in raw.columns]
    # Bound, so that no text is parsed again for each use of its number or of the time.
    texts = {c: c for c in TIME_PARTS} | {c: MEASURE_TEXTS.get(c, c) for c in config.RAW_MEASURES}
    numbers = with_bound(raw, **{f"number_{c}": decimal_number(_text(raw, text)) for c, text in texts.items()})
    number = lambda c: finite(f"number_{c}")
    parsed = with_bound(numbers, timestamp=_instant([number(c) for c in TIME_PARTS], tz)).select(
        *lineage, "timestamp", F.col("station").alias("station_id"), *[_measure(c, number(c)) for c in config.RAW_MEASURES]
    )
    reason = (
        F.when(F.col("station_id").isNull() | (F.col("station_id") == ""), F.lit(REASON_MISSING_STATION))
        .when(F.col("timestamp").isNull(), F.lit(REASON_INVALID_TIME))
    )
    return parsed.withColumn("reason", reason)


def clean_raw_readings(raw: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Typed, timestamped readings of every usable raw line; repeated lines stay repeated."""
    return annotate_raw_rows(raw, tz).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def rejected_raw_rows(raw: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """One row per distinct (source_file, line_no) that parsing drops, with its reason."""
    check_raw_columns(raw.columns)
    keys = canonical_raw(raw).select("source_file", "line_no", *config.RAW_KEY_COLUMNS)  # no measure is parsed
    return (
        annotate_raw_rows(keys, tz)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "reason")
        .dropDuplicates(["source_file", "line_no"])
    )


def kept_raw_lines(raw: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Usable raw lines, one per distinct (source_file, line_no), with lineage columns."""
    return (
        annotate_raw_rows(raw, tz)
        .where(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates(["source_file", "line_no"])
    )


def assemble_timestamp(raw: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Adds ``timestamp`` from local date parts and drops rows without a valid time or station."""
    raw = canonical_raw(raw)
    ts = raw_timestamp(raw, tz)
    station = F.col("station")
    return raw.withColumn("timestamp", ts).where(
        F.col("timestamp").isNotNull() & station.isNotNull() & (station != "")
    )


def coerce_measures(raw: DataFrame) -> DataFrame:
    """The nine measures as DOUBLEs (junk, NaN and sensor error codes NULL), replacing the text columns."""
    raw = canonical_raw(raw)
    text = ("pm2_5", "pm10", "so2", "no2", "co", "o3", "temp", "dewp", "wspm")
    keep = [c for c in raw.columns if c not in text]
    return raw.select(*keep, *raw_measures(raw))


def mask_negative_readings(df: DataFrame, cols=config.NON_NEGATIVE_RAW) -> DataFrame:
    """Pollutants and wind speed below zero become NULL; zero stays, temperatures keep their sign."""
    return df.select(*[F.when(F.col(c) >= 0, F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])
