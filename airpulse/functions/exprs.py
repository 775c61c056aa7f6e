"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage codegen.
Time helpers never depend on the session time zone: instants are converted to the
network's wall clock with an explicit zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType

MICROS_PER_HOUR = 3_600_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL and numbers pass through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def nan_columns_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, keeping names and order."""
    return df.select(
        *[
            nan_to_null(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def with_bound(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each worked out once per row.

    Spark copies the expression behind a column into later expressions and filters that
    use it, so a parse used in several places runs (and is compiled) as many times.  It does
    not do so for the output of a generator, here of one row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


#: Letters in texts that a cast takes for numbers too: "5d", "5f", "0x1p3", "NaN", "Infinity".
NO_DECIMAL = "[dfxnDFXN]"


def decimal_number(text: str | Column) -> Column:
    """Text (or a number) as a DOUBLE when it reads as a decimal number, else NULL; huge ones are infinite."""
    text = col_of(text).cast("string")
    return F.when(~text.rlike(NO_DECIMAL), text.try_cast("double"))


def finite(number: str | Column) -> Column:
    """Infinite numbers become NULL."""
    number = col_of(number)
    return F.when(F.abs(number) != F.lit(float("inf")), number)


def finite_number(text: str | Column) -> Column:
    """Text (or a number) as a DOUBLE when it reads as a finite decimal number, else NULL."""
    return finite(decimal_number(text))


def whole(number: str | Column) -> Column:
    """A DOUBLE as an INT; NULL when not a whole number."""
    number = col_of(number)
    return F.when(number == F.floor(number), number).try_cast("int")


def whole_number(text: str | Column) -> Column:
    """Text such as '4' or '4.0' as an INT; NULL when not a whole number."""
    return whole(finite_number(text))


def local_wall(ts: str | Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit(tz), col_of(ts))


def local_day(ts: str | Column, tz: str) -> Column:
    """Calendar date in ``tz`` of an instant."""
    return F.to_date(local_wall(ts, tz))


def instant_at(day: Column, tz: str, hour: int = 0) -> Column:
    """The instant of ``hour``:00 local time on a DATE column."""
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0), F.lit(0), F.lit(tz)
    )


def instant_from_wall(wall: Column, tz: str) -> Column:
    """Instant of a TIMESTAMP_NTZ read as wall time in ``tz``."""
    return F.make_timestamp(
        F.year(wall),
        F.month(wall),
        F.dayofmonth(wall),
        F.hour(wall),
        F.minute(wall),
        F.extract(F.lit("SECOND"), wall),
        F.lit(tz),
    )


def normalize_timezone(df: DataFrame, column: str, tz: str) -> DataFrame:
    """Naive (TIMESTAMP_NTZ) values are wall time in ``tz``; instants are kept."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return df.withColumn(column, instant_from_wall(F.col(column), tz))
    return df


def literal_instant(value: dt.datetime | str, tz: str) -> dt.datetime:
    """A Python datetime (naive = wall time in ``tz``) as an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(tz))
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime | str, tz: str) -> Column:
    """A TIMESTAMP literal; plan-time constant, so comparisons reach the Parquet scan."""
    utc = literal_instant(value, tz)
    micros = int((utc - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def hour_floor(ts: str | Column) -> Column:
    """Start of the UTC hour of an instant (equals the local hour in whole-hour zones)."""
    us = F.unix_micros(col_of(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def add_hours(ts: Column, hours: Column | int) -> Column:
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return ts + F.make_dt_interval(F.lit(0), h.cast("int"))


def clip(c: Column, lo: Column, hi: Column) -> Column:
    """Null-safe clip: NULL stays NULL (``least(greatest(NULL, lo), hi)`` would give lo)."""
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def magnus(x: Column) -> Column:
    """exp(17.625 x / (243.04 + x)), the Magnus vapour-pressure term."""
    return F.exp(F.try_divide(F.lit(17.625) * x, F.lit(243.04) + x))


def relative_humidity(temp: Column, dewp: Column) -> Column:
    """Relative humidity (%) from temperature and dew point, clipped to [0, 100]."""
    rh = F.lit(100.0) * F.try_divide(magnus(dewp.cast("double")), magnus(temp.cast("double")))
    return clip(rh, F.lit(0.0), F.lit(100.0))


def pearson(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """Pearson r from co-moment sums; NULL below two pairs or for a constant side."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), r)
    return clip(r, F.lit(-1.0), F.lit(1.0))


def one_decimal(x: Column) -> Column:
    """Text with one decimal, rounding the exact binary value half to even."""
    return F.call_function("format_number", x, F.lit("0.0"))


def whole_percent(share: Column) -> Column:
    """'12%' for 0.125: 100 x share rounded half to even, no decimals."""
    return F.concat(F.call_function("format_number", share * F.lit(100.0), F.lit("0")), F.lit("%"))


def present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    cols = set(df.columns)
    return [n for n in names if n in cols]


def require_columns(df: DataFrame, names: Sequence[str], what: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")
