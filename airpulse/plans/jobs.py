"""Table-level jobs: each reads the named tables of a data folder and returns its result.

Folder layout: ``<data_dir>/<table>.parquet`` for the landed tables
``raw_station_rows``, ``monitor_sites``, ``weather_archive_payloads``,
``feed_location_payloads``, ``feed_measurement_payloads`` and the processed
``hourly_observations``.  Every job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpulse import config
from airpulse.functions.ordering import checkpoint_dir
from airpulse.operators import agreement, enrich, episodes, kpis, livefeed, outlook, quality, selection, snapshots, spellings, stats, timeseries
from airpulse.plans import build as build_plan
from airpulse.plans import dashboard, feed_build
from airpulse.sources import feed, raw_rows, weather
from airpulse.sources.observations import read_observations
from airpulse.sources.tables import read_table, table_path

TZ = config.TIMEZONE

# Parameters of the example views.
EXAMPLE_DATE_RANGE = ("2025-04-05", "2025-04-12")
EXAMPLE_TARGET = "2025-04-10T12:30:00"
EXAMPLE_PLAYBACK_START = "2025-04-10T18:00:00"


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, table_path(data_dir, "hourly_observations"), TZ)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_rows.read_raw_rows(spark, table_path(data_dir, "raw_station_rows"))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_rows.clean_raw_readings(_raw(spark, data_dir), TZ)


def _quarantined(spark: SparkSession, name: str, rejected: DataFrame) -> DataFrame:
    path = build_plan.scratch_path(spark, name)
    build_plan.write_quarantine(rejected, path)
    return spark.read.parquet(path)


# ---- raw station rows -> observations -------------------------------------------------


def clean_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir)


def rejected_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines that cannot be used, as written to and read from a quarantine table."""
    return _quarantined(spark, "raw-quarantine", raw_rows.rejected_raw_rows(_raw(spark, data_dir), TZ))


def duplicate_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.duplicate_station_hours(_readings(spark, data_dir))


def densify_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.densify_hourly(_readings(spark, data_dir))


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.interpolate_gaps(timeseries.densify_chunked(_readings(spark, data_dir)))


def raw_relative_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = raw_rows.kept_raw_lines(_raw(spark, data_dir), TZ)
    with_rh = enrich.derive_humidity(lines)
    return with_rh.select(
        "source_file", "line_no", "timestamp", "station_id", "temp_local", "dewp_local", "humidity_local"
    )


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = _readings(spark, data_dir).select("station_id").distinct()
    registry = enrich.station_registry(read_table(spark, data_dir, "monitor_sites"))
    return enrich.attach_coordinates(stations, registry).select("station_id", "lat", "lon", "registered")


def weather_payload_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_payload_hours(read_table(spark, data_dir, "weather_archive_payloads"), TZ)


def city_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.city_weather_hours(read_table(spark, data_dir, "weather_archive_payloads"), TZ)


def _build(spark: SparkSession, data_dir: str, skip_weather: bool) -> DataFrame:
    out = build_plan.scratch_path(spark, "observations")
    return build_plan.run_build(
        spark,
        raw_path=table_path(data_dir, "raw_station_rows"),
        output_path=out,
        sites_path=table_path(data_dir, "monitor_sites"),
        weather_path=table_path(data_dir, "weather_archive_payloads"),
        skip_weather=skip_weather,
        tz=TZ,
    )


def build_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, skip_weather=False)


def build_observations_local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, skip_weather=True)


def build_observations_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table of the places that the live feed covers."""
    city = build_plan.read_weather_or_none(spark, table_path(data_dir, "weather_archive_payloads"), TZ)
    return feed_build.run_feed_build(spark, feed_measurements_located(spark, data_dir), build_plan.scratch_path(spark, "feed-observations"), city)


def station_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which station each spelling of a name belongs to, and whether its spellings can be merged."""
    return spellings.station_name_matches(_readings(spark, data_dir), read_table(spark, data_dir, "monitor_sites"))


# ---- observation analytics ------------------------------------------------------------


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _obs(spark, data_dir)


def winsorize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.winsorize(_obs(spark, data_dir), config.POLLUTANTS, keep=["timestamp", "station_id"])


def approx_winsorize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.winsorize(_obs(spark, data_dir), config.POLLUTANTS, approx=True, keep=["timestamp", "station_id"])


def filter_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.filter_observations(_obs(spark, data_dir), EXAMPLE_DATE_RANGE, [], config.POLLUTANTS, TZ)


def recent_days_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.filter_recent_days(_obs(spark, data_dir), 180, TZ)


def default_filtered_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.default_working_set(_obs(spark, data_dir), 180, TZ)


def order_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.order_observations(_obs(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.dataset_profile(_obs(spark, data_dir), TZ)


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.distinct_stations(_obs(spark, data_dir))


def available_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.available_days(_obs(spark, data_dir), TZ)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_snapshot(_obs(spark, data_dir))


def nearest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.nearest_snapshot(_obs(spark, data_dir), "pm25", EXAMPLE_TARGET, TZ)


def playback_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.playback_frames(_obs(spark, data_dir), "pm25", EXAMPLE_PLAYBACK_START, 12, TZ)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = snapshots.nearest_snapshot(_obs(spark, data_dir), "pm25", EXAMPLE_TARGET, TZ)
    return snapshots.map_points(snap, "pm25", 5.0)


def hotspot_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.hotspot_spread(_obs(spark, data_dir), "pm25")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_summary(_obs(spark, data_dir), "pm25")


def kpi_all_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_all_pollutants(_obs(spark, data_dir))


def exceedance_hours_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.exceedance_hours_by_station(_obs(spark, data_dir))


def rank_stations_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.rank_stations_latest(_obs(spark, data_dir), "pm25", 12)


def rank_stations_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.rank_stations_period(_obs(spark, data_dir), "pm25", 12)


def rank_stations_all_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.rank_stations_all_pollutants(_obs(spark, data_dir), config.POLLUTANTS, 12)


def station_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.station_daily_means(_obs(spark, data_dir), "pm25", TZ)


def city_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.city_daily_means(_obs(spark, data_dir), "pm25", TZ)


def city_daily_means_all_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.city_daily_means_long(_obs(spark, data_dir), config.POLLUTANTS, TZ)


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = timeseries.city_daily_means(_obs(spark, data_dir), "pm25", TZ)
    return episodes.daily_change(daily, "pm25")


def heavy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.heavy_days(_obs(spark, data_dir), "pm25", 0.9, TZ)


def sharp_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.sharp_shifts(_obs(spark, data_dir), "pm25", 0.95, TZ)


def detect_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.detect_events(_obs(spark, data_dir), "pm25", TZ)


def events_all_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.events_all_pollutants(_obs(spark, data_dir), config.POLLUTANTS, TZ)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(_obs(spark, data_dir))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.linear_fit(_obs(spark, data_dir), "temp", "pm25")


def fit_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.fit_line(_obs(spark, data_dir), "temp", "pm25", 100)


def sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.sample_pairs(_obs(spark, data_dir), "temp", "pm25", 8000, 42)


def sampled_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sampled_regression(_obs(spark, data_dir), TZ)


def overview_recent_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.overview_kpis(_obs(spark, data_dir), TZ)


def overview_recent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.overview_ranking(_obs(spark, data_dir), TZ)


def overview_recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.overview_trend(_obs(spark, data_dir), TZ)


def overview_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.overview_events(_obs(spark, data_dir), TZ)


def playback_default_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.playback_default_frames(_obs(spark, data_dir), TZ)


def playback_default_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.playback_default_spread(_obs(spark, data_dir), TZ)


def correlation_recent_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.correlation_recent_matrix(_obs(spark, data_dir), TZ)


def air_quality_index_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.air_quality_index_days(_obs(spark, data_dir), TZ)


def station_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.station_ranking_changes(_obs(spark, data_dir), "pm25", TZ)


def weather_adjusted_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.weather_adjusted_daily_means(_obs(spark, data_dir), "pm25", TZ)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.forecast_next_day(_obs(spark, data_dir), "pm25", TZ)


# ---- live feed ------------------------------------------------------------------------


def feed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_locations(read_table(spark, data_dir, "feed_location_payloads"))


def feed_location_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_location_directory(feed_locations(spark, data_dir))


def feed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_measurements(read_table(spark, data_dir, "feed_measurement_payloads"))


def rejected_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed results that cannot be used, as written to and read from a quarantine table."""
    return _quarantined(spark, "feed-quarantine", feed.rejected_feed_readings(read_table(spark, data_dir, "feed_measurement_payloads")))


def feed_measurements_located(spark: SparkSession, data_dir: str) -> DataFrame:
    return livefeed.locate_measurements(feed_measurements(spark, data_dir), feed_location_directory(spark, data_dir))


def pivot_feed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return livefeed.pivot_measurements(feed_measurements_located(spark, data_dir), config.FEED_PARAMETERS)


def _wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide live table, checkpointed: the gate, its window and the rows all read it."""
    checkpoint_dir(spark)
    return pivot_feed_measurements(spark, data_dir).checkpoint(eager=True)


def station_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return livefeed.station_hour_coverage(_wide_table(spark, data_dir), config.COVERAGE_HOURS)


def feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return livefeed.feed_status(_wide_table(spark, data_dir), config.COVERAGE_HOURS, config.MIN_COVERAGE)


def _fallback(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    wide = _wide_table(spark, data_dir)
    history = read_table(spark, data_dir, "hourly_observations")
    return livefeed.live_or_fallback(wide, history, config.COVERAGE_HOURS, config.MIN_COVERAGE)


def live_or_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = _fallback(spark, data_dir)
    return livefeed.monitor_rows(rows)


def realtime_monitor_view(spark: SparkSession, data_dir: str) -> DataFrame:
    status, rows = _fallback(spark, data_dir)
    return livefeed.realtime_monitor_view(status, rows)


def hourly_coverage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return livefeed.hourly_coverage_windows(pivot_feed_measurements(spark, data_dir), 24, config.MIN_COVERAGE)


def feed_station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return agreement.feed_station_agreement(feed_measurements(spark, data_dir), feed_location_directory(spark, data_dir), _obs(spark, data_dir))


# ---- data quality ---------------------------------------------------------------------


def station_data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_data_completeness(_obs(spark, data_dir), config.POLLUTANTS, TZ)


def raw_file_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_file_landing_report(_raw(spark, data_dir), TZ)


def feed_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_landing_delay(feed_measurements(spark, data_dir))


def episode_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.episode_spans(_obs(spark, data_dir), config.POLLUTANTS, TZ)
