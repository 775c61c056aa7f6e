"""Daily figures for the public and for planning: air quality index, ranking changes, weather-adjusted means, forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import add_hours, instant_at, local_day, nan_to_null, ts_literal
from airpulse.operators.regression import fit_three, plane
from airpulse.operators.timeseries import station_daily_means

#: Index values, and for each pollutant the concentrations at which they are reached.
INDEX = (0, 50, 100, 150, 200, 300, 400, 500)
CONCENTRATIONS = {
    "pm25": (0, 35, 75, 115, 150, 250, 350, 500),
    "pm10": (0, 50, 150, 250, 350, 420, 500, 600),
    "no2": (0, 100, 200, 700, 1200, 2340, 3090, 3840),
    "so2": (0, 150, 500, 650, 800),
    "co": (0, 5, 10, 35, 60, 90, 120, 150),
    "o3": (0, 160, 200, 300, 400, 800, 1000, 1200),
}

#: Days of readings that a forecast is fitted on, and days of its backtest.
FITTED_DAYS, TESTED_DAYS = 28, 7


def air_quality_index(value: Column, pollutant: str) -> Column:
    """Index of a concentration, in straight lines between the table's points and flat beyond the last."""
    points = list(zip(CONCENTRATIONS[pollutant], INDEX))
    index = F.lit(float(points[-1][1]))
    for (low, at_low), (high, at_high) in reversed(list(zip(points, points[1:]))):
        index = F.when(value <= high, at_low + (value - low) * ((at_high - at_low) / (high - low))).otherwise(index)
    return F.when(value.isNotNull(), index)


def air_quality_index_days(df: DataFrame, tz: str = config.TIMEZONE) -> DataFrame:
    """Per station and local day: the largest hourly index, its pollutant, and the hours with an index above 100.

    The index rises with the concentration, so each pollutant's daily maximum decides.
    Pollutants that tie to six decimals are taken in the order of ``CONCENTRATIONS``.
    """
    usable = {p: F.when(nan_to_null(p) >= 0, F.col(p)) for p in CONCENTRATIONS}
    over = F.greatest(*[F.coalesce(usable[p] > limit, F.lit(False)) for p, limit in config.THRESHOLDS.items()])
    days = df.groupBy("station_id", local_day("timestamp", tz).alias("day")).agg(
        *[F.max(v).alias(p) for p, v in usable.items()], F.count(F.when(over, F.lit(1))).alias("hours_over")
    )
    days = days.select("station_id", "day", "hours_over", *[air_quality_index(F.col(p), p).alias(p) for p in usable]).withColumn("peak_index", F.greatest(*usable))
    worst = F.coalesce(*[F.when(F.round(p, 6) == F.round("peak_index", 6), F.lit(p)) for p in usable])
    return days.where("peak_index is not null").select("station_id", "day", "peak_index", worst.alias("pollutant"), "hours_over")


def station_ranking_changes(df: DataFrame, pollutant: str = "pm25", tz: str = config.TIMEZONE) -> DataFrame:
    """Each station's rank by daily mean (1 is the highest) and its change since the station's day before with a mean."""
    means = station_daily_means(df, pollutant, tz).where(F.col(pollutant).isNotNull())
    by_level = Window.partitionBy("day").orderBy(F.round(pollutant, 6).desc(), "station_id")
    ranked = means.withColumn("rank", F.row_number().over(by_level))
    by_day = Window.partitionBy("station_id").orderBy("day")
    before = ranked.select("station_id", "day", pollutant, "rank", F.lag("day").over(by_day).alias("previous_day"), F.lag("rank").over(by_day).alias("previous_rank"))
    return before.withColumn("rank_change", F.col("previous_rank") - F.col("rank"))


def weather_adjusted_daily_means(df: DataFrame, pollutant: str = "pm25", tz: str = config.TIMEZONE) -> DataFrame:
    """Daily means with the part that temperature, humidity and wind explain taken out, per station.

    A station's hourly values are fitted on the three by least squares.  ``expected`` is the
    day's mean fitted value and ``adjusted`` what remains, at the station's overall level; both
    are NULL where the fit is not unique.
    """
    columns = [pollutant, *config.WEATHER]
    complete = df.select("station_id", "timestamp", *[nan_to_null(c).alias(c) for c in columns]).dropna(subset=columns)
    daily = complete.groupBy("station_id", local_day("timestamp", tz).alias("day")).agg(F.count(F.lit(1)).alias("hours"), *[F.avg(c).alias(c) for c in columns])
    fitted = daily.join(fit_three(complete, "station_id", pollutant, config.WEATHER), "station_id").withColumn("expected", plane(pollutant, config.WEATHER))
    return fitted.select("station_id", "day", "hours", pollutant, "expected", (F.col(pollutant) - F.col("expected") + F.col(f"mean_{pollutant}")).alias("adjusted"))


def forecast_next_day(df: DataFrame, pollutant: str = "pm25", tz: str = config.TIMEZONE) -> DataFrame:
    """Hourly forecast of each station for the day after the last, and for the seven days before it as a backtest.

    A day is forecast from what was known at its midnight: the value 24 hours before, the
    mean of the day before and that of the seven days before, weighed by a least-squares fit
    over all stations' readings of the four weeks before.  Where that fit is not unique the
    mean of the day before is the forecast.  An empty table gives no rows.
    """
    day = local_day("timestamp", tz)
    last = df.agg(F.max(day)).first()[0]
    if last is None:
        last = dt.date(1970, 1, 1)
    first = last - dt.timedelta(days=TESTED_DAYS - 1)
    since = dt.datetime.combine(first - dt.timedelta(days=FITTED_DAYS + 8), dt.time())
    recent = df.where(F.col("timestamp") >= ts_literal(since, tz)).select("station_id", "timestamp", day.alias("day"), nan_to_null(pollutant).alias("actual"))

    week = Window.partitionBy("station_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    before = Window.partitionBy("station_id").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    stations = recent.groupBy("station_id", "day").agg(F.avg("actual").alias("mean"))
    ahead = stations.where(F.col("day") == F.lit(last)).select("station_id", F.date_add("day", 1).alias("day"), F.lit(None).cast("double").alias("mean"))
    tested = stations.where(F.col("day") >= F.lit(first)).select("station_id").distinct()
    days = F.explode(F.sequence(F.lit(first), F.date_add(F.lit(last), 1))).alias("day")
    # Every day to forecast has a row, whether or not the station reported on it.
    all_days = stations.unionAll(ahead).unionAll(tested.select("station_id", days, F.lit(None).cast("double"))).groupBy("station_id", "day").agg(F.max("mean").alias("mean"))
    known = all_days.select("station_id", "day", F.max("mean").over(before).alias("yesterday"), F.avg("mean").over(week).alias("week"))

    hour = F.explode(F.sequence(F.lit(0), F.lit(23)))
    grid = tested.select("station_id", days).select("station_id", "day", hour.alias("hour")).select("station_id", "day", add_hours(instant_at(F.col("day"), tz), F.col("hour")).alias("timestamp"))
    wanted = grid.join(recent.select("station_id", "timestamp", "actual"), ["station_id", "timestamp"], "left").withColumn("target", F.lit(True))
    older = recent.where(F.col("day") < F.lit(first)).select("station_id", "timestamp", "day", "actual", F.lit(False).alias("target"))
    lagged = recent.select("station_id", add_hours(F.col("timestamp"), 24).alias("timestamp"), F.col("actual").alias("baseline"))
    rows = wanted.select(*older.columns).unionAll(older).join(lagged, ["station_id", "timestamp"], "left").join(known, ["station_id", "day"], "left")
    rows = rows.withColumn("same_hour", F.coalesce("baseline", "yesterday"))

    inputs = ["same_hour", "yesterday", "week"]
    fits_from = F.greatest(F.date_add("day", 1), F.lit(first))
    fits_to = F.least(F.date_add("day", FITTED_DAYS), F.date_add(F.lit(last), 1))
    # Logarithms keep single very high readings from bending the fit.
    level = lambda c: F.when(F.col(c).isNotNull(), F.log1p(F.greatest(c, F.lit(0.0))))  # greatest() skips NULL
    rows = rows.select("station_id", "timestamp", "day", "target", "actual", "baseline", level("actual").alias("level"), *[level(c).alias(c) for c in inputs])
    pairs = rows.dropna(subset=["actual", *inputs]).where(fits_from <= fits_to).select("level", *inputs, F.explode(F.sequence(fits_from, fits_to)).alias("day"))
    value = F.expm1(F.coalesce(plane("level", inputs), F.col("yesterday")))
    forecast = F.when(F.col("yesterday").isNotNull(), F.greatest(value, F.lit(0.0)))
    joined = rows.where("target").join(fit_three(pairs, "day", "level", inputs), "day", "left")
    return joined.select("station_id", "timestamp", "actual", "baseline", forecast.alias("forecast"))
