"""Defaults shared by all jobs.  Every value is also an argument of the operators."""

from __future__ import annotations

# Local time zone of the network; day bins and wall-clock date parts use it.
TIMEZONE = "Asia/Shanghai"

# Measure names of the observation table.
POLLUTANTS = ("pm25", "pm10", "no2", "so2", "co", "o3")
WEATHER = ("temp", "humidity", "wind_speed")

# Exceedance thresholds per pollutant (same units as the readings: ug/m3, co in mg/m3).
THRESHOLDS = {"pm25": 75.0, "pm10": 150.0, "no2": 200.0, "so2": 500.0, "co": 10.0, "o3": 200.0}

# Coordinates given to stations missing from the registry (city centre).
DEFAULT_POINT = (39.9042, 116.4074)

# Live-feed gate: share of expected station-hours that must be present.
MIN_COVERAGE = 0.60
COVERAGE_HOURS = 24

# Parameters kept as columns of the wide live table.
FEED_PARAMETERS = ("pm25", "pm10", "no2", "so2", "co", "o3", "temperature", "relativehumidity", "um003")

# Raw station export: measure columns after renaming, in output order.
RAW_MEASURES = ("pm25", "pm10", "so2", "no2", "co", "o3", "temp_local", "dewp_local", "wind_speed_local")
# Raw measures that cannot be negative (a negative value is a sensor error code).
NON_NEGATIVE_RAW = ("pm25", "pm10", "so2", "no2", "co", "o3", "wind_speed_local")
RAW_KEY_COLUMNS = ("year", "month", "day", "hour", "station")

# Observation table columns, in order.
OBSERVATION_COLUMNS = ("timestamp", "station_id", "lat", "lon") + POLLUTANTS + WEATHER

# Hours per chunk when a station's hourly series is generated or scanned in pieces.
# Keeps one busy station from landing in a single task.
SERIES_CHUNK_HOURS = 168

# Interpolation fills at most this many hours into each interior gap.
INTERPOLATION_LIMIT = 3

# Feed status message of an empty feed.
STATUS_EMPTY = "OpenAQ returned no recent rows for this city."

# Event labels.
EVENT_HEAVY = "heavy_pollution"
EVENT_SHIFT = "sharp_shift"
