"""The live feed beside the official stations: nearest stations and hourly agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.functions.exprs import hour_floor, nan_to_null, pearson
from airpulse.functions.ordering import checkpoint_dir

EARTH_KM = 6371.0
#: Compared pollutants; the feed gives co in another unit.
COMPARED = ("pm25", "pm10", "no2", "so2", "o3")
#: Edges of the search cubes in Earth radii: about 12, 100 and 800 km, then everywhere.
CUBES = (1 / 512, 1 / 64, 1 / 8, 2.0)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(edge: float) -> list[Column]:
    """Cube of the given edge in which a place of the unit sphere lies."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(c / edge) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_stations(locations: DataFrame, stations: DataFrame) -> DataFrame:
    """(location_id, nearest_station, distance_km) by great-circle distance, ties to the smaller station_id.

    Places are dealt into cubes in space, so no pole or date line gets in the way.  A location
    is compared with the stations of its own and the adjoining cubes; all others are at least
    one edge away.  Locations without a station that close are searched again in larger cubes.
    Rows with a missing coordinate take no part.
    """
    checkpoint_dir(locations.sparkSession)
    left = locations.select("location_id", "lat", "lon").dropna()
    stations = stations.select(F.col("station_id").alias("nearest_station"), "lat", "lon").dropna()
    found = None
    for edge in CUBES:
        x, y, z = _cube(edge)
        near = left.select("location_id", "lat", "lon", x.alias("x0"), y.alias("y0"), z.alias("z0"))
        for c in "xyz":
            near = near.select("*", F.explode(F.array(*[F.col(f"{c}0") + d for d in (-1, 0, 1)])).alias(c))
        dealt = stations.select("nearest_station", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), x.alias("x"), y.alias("y"), z.alias("z"))
        km = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")).alias("distance_km")
        best = near.join(dealt, ["x", "y", "z"]).select("location_id", km, "nearest_station").groupBy("location_id").agg(F.min(F.struct("distance_km", "nearest_station")).alias("b"))
        chord = 2 * F.sin(F.col("b.distance_km") / (2 * EARTH_KM))
        sure = best.where((chord < edge) | F.lit(edge == CUBES[-1])).select("location_id", "b.nearest_station", "b.distance_km").checkpoint()
        found = sure if found is None else found.unionAll(sure)
        left = left.join(sure, "location_id", "left_anti")
        if left.isEmpty():
            break
    return found


def feed_station_agreement(readings: DataFrame, directory: DataFrame, observations: DataFrame) -> DataFrame:
    """Per feed location and pollutant: how its hourly means compare with the nearest station's values.

    Only hours in which both have a value count; a location and pollutant without any has no
    row.  A station lies where its latest row puts it.
    """
    places = observations.groupBy("station_id").agg(F.max_by(F.struct("lat", "lon"), "timestamp").alias("p")).select("station_id", "p.lat", "p.lon")
    nearest = nearest_stations(directory, places)
    usable = readings.where(F.col("parameter").isin(*COMPARED) & (F.col("value") >= 0))
    feed = usable.groupBy("location_id", hour_floor("timestamp").alias("timestamp")).agg(*[F.avg(F.when(F.col("parameter") == p, F.col("value"))).alias(f"feed_{p}") for p in COMPARED])
    hours = feed.join(nearest, "location_id").join(observations.select(F.col("station_id").alias("nearest_station"), "timestamp", *COMPARED), ["nearest_station", "timestamp"])
    each = F.inline(F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(f"feed_{p}").alias("feed"), nan_to_null(p).alias("station")) for p in COMPARED]))
    pairs = hours.select("location_id", "nearest_station", "distance_km", each).dropna(subset=["feed", "station"])
    sums = pairs.groupBy("location_id", "pollutant", "nearest_station", "distance_km").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("feed").alias("feed_mean"), F.avg("station").alias("station_mean"),
        F.covar_pop("feed", "station").alias("c"), F.var_pop("feed").alias("v"), F.var_pop("station").alias("w"),
    )
    r = pearson(F.col("c"), F.col("v"), F.col("w"), F.col("hours"))
    return sums.select("location_id", "pollutant", "nearest_station", "distance_km", "hours", "feed_mean", "station_mean", r.alias("correlation"))
