WITH obs AS (
  SELECT "timestamp", station_id,
    CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
    CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
    CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
    CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
    CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2,
    CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS so2,
    CASE WHEN isnan(co) THEN NULL ELSE co END AS co,
    CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3,
    CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed
  FROM hourly_observations
)
SELECT 'pm25' AS pollutant, CAST(75 AS DOUBLE) AS threshold,
  avg(CASE WHEN "timestamp" = l.latest THEN pm25 END) AS latest_mean,
  avg(CASE WHEN "timestamp" >= l.latest - INTERVAL 24 HOUR THEN pm25 END) AS rolling_24h_mean,
  CAST(count(*) FILTER (WHERE pm25 > 75) AS BIGINT) AS exceed_hours,
  max(CASE WHEN "timestamp" = l.latest THEN pm25 END) - min(CASE WHEN "timestamp" = l.latest THEN pm25 END) AS station_spread
FROM obs, (SELECT max("timestamp") AS latest FROM obs) l
UNION ALL
SELECT 'pm10' AS pollutant, CAST(150 AS DOUBLE) AS threshold,
  avg(CASE WHEN "timestamp" = l.latest THEN pm10 END) AS latest_mean,
  avg(CASE WHEN "timestamp" >= l.latest - INTERVAL 24 HOUR THEN pm10 END) AS rolling_24h_mean,
  CAST(count(*) FILTER (WHERE pm10 > 150) AS BIGINT) AS exceed_hours,
  max(CASE WHEN "timestamp" = l.latest THEN pm10 END) - min(CASE WHEN "timestamp" = l.latest THEN pm10 END) AS station_spread
FROM obs, (SELECT max("timestamp") AS latest FROM obs) l
UNION ALL
SELECT 'no2' AS pollutant, CAST(200 AS DOUBLE) AS threshold,
  avg(CASE WHEN "timestamp" = l.latest THEN no2 END) AS latest_mean,
  avg(CASE WHEN "timestamp" >= l.latest - INTERVAL 24 HOUR THEN no2 END) AS rolling_24h_mean,
  CAST(count(*) FILTER (WHERE no2 > 200) AS BIGINT) AS exceed_hours,
  max(CASE WHEN "timestamp" = l.latest THEN no2 END) - min(CASE WHEN "timestamp" = l.latest THEN no2 END) AS station_spread
FROM obs, (SELECT max("timestamp") AS latest FROM obs) l
UNION ALL
SELECT 'so2' AS pollutant, CAST(500 AS DOUBLE) AS threshold,
  avg(CASE WHEN "timestamp" = l.latest THEN so2 END) AS latest_mean,
  avg(CASE WHEN "timestamp" >= l.latest - INTERVAL 24 HOUR THEN so2 END) AS rolling_24h_mean,
  CAST(count(*) FILTER (WHERE so2 > 500) AS BIGINT) AS exceed_hours,
  max(CASE WHEN "timestamp" = l.latest THEN so2 END) - min(CASE WHEN "timestamp" = l.latest THEN so2 END) AS station_spread
FROM obs, (SELECT max("timestamp") AS latest FROM obs) l
UNION ALL
SELECT 'co' AS pollutant, CAST(10 AS DOUBLE) AS threshold,
  avg(CASE WHEN "timestamp" = l.latest THEN co END) AS latest_mean,
  avg(CASE WHEN "timestamp" >= l.latest - INTERVAL 24 HOUR THEN co END) AS rolling_24h_mean,
  CAST(count(*) FILTER (WHERE co > 10) AS BIGINT) AS exceed_hours,
  max(CASE WHEN "timestamp" = l.latest THEN co END) - min(CASE WHEN "timestamp" = l.latest THEN co END) AS station_spread
FROM obs, (SELECT max("timestamp") AS latest FROM obs) l
UNION ALL
SELECT 'o3' AS pollutant, CAST(200 AS DOUBLE) AS threshold,
  avg(CASE WHEN "timestamp" = l.latest THEN o3 END) AS latest_mean,
  avg(CASE WHEN "timestamp" >= l.latest - INTERVAL 24 HOUR THEN o3 END) AS rolling_24h_mean,
  CAST(count(*) FILTER (WHERE o3 > 200) AS BIGINT) AS exceed_hours,
  max(CASE WHEN "timestamp" = l.latest THEN o3 END) - min(CASE WHEN "timestamp" = l.latest THEN o3 END) AS station_spread
FROM obs, (SELECT max("timestamp") AS latest FROM obs) l
