"""airpulse: air-quality and weather analytics for monitoring-station networks on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole chain:

* ``sources``   -- landed raw station rows, observation tables, weather and feed payloads
* ``operators`` -- cleaning, hourly grid, interpolation, enrichment, snapshots, KPIs,
                   rankings, daily series, episodes, statistics and the live feed
* ``plans``     -- end-to-end jobs: the observation build, dashboard views, the
                   realtime monitor, and table-level entry points
* ``streaming`` -- Structured Streaming versions of the ingest and feed jobs
"""

__version__ = "0.1.0"
