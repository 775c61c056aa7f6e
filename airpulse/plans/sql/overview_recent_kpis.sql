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
),
recent AS (
  SELECT obs.* FROM obs,
    (SELECT greatest(CAST(timezone('Asia/Shanghai', max("timestamp")) AS DATE) - INTERVAL 179 DAY,
                     CAST(timezone('Asia/Shanghai', min("timestamp")) AS DATE)) AS first_day FROM obs) b
  WHERE CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) >= b.first_day
),
view AS (
  SELECT * FROM recent WHERE pm25 IS NOT NULL OR pm10 IS NOT NULL OR no2 IS NOT NULL OR so2 IS NOT NULL OR co IS NOT NULL OR o3 IS NOT NULL
)
SELECT avg(CASE WHEN "timestamp" = l.latest THEN pm25 END) AS latest_mean,
  avg(CASE WHEN "timestamp" >= l.latest - INTERVAL 24 HOUR THEN pm25 END) AS rolling_24h_mean,
  CAST(count(*) FILTER (WHERE pm25 > 75) AS BIGINT) AS exceed_hours,
  max(CASE WHEN "timestamp" = l.latest THEN pm25 END) - min(CASE WHEN "timestamp" = l.latest THEN pm25 END) AS station_spread
FROM view, (SELECT max("timestamp") AS latest FROM view) l
