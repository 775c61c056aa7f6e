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
SELECT station_id, 'pm25' AS pollutant, CAST(count(pm25) AS BIGINT) AS valued_hours, CAST(count(*) FILTER (WHERE pm25 > 75) AS BIGINT) AS exceed_hours FROM obs GROUP BY station_id
UNION ALL
SELECT station_id, 'pm10' AS pollutant, CAST(count(pm10) AS BIGINT) AS valued_hours, CAST(count(*) FILTER (WHERE pm10 > 150) AS BIGINT) AS exceed_hours FROM obs GROUP BY station_id
UNION ALL
SELECT station_id, 'no2' AS pollutant, CAST(count(no2) AS BIGINT) AS valued_hours, CAST(count(*) FILTER (WHERE no2 > 200) AS BIGINT) AS exceed_hours FROM obs GROUP BY station_id
UNION ALL
SELECT station_id, 'so2' AS pollutant, CAST(count(so2) AS BIGINT) AS valued_hours, CAST(count(*) FILTER (WHERE so2 > 500) AS BIGINT) AS exceed_hours FROM obs GROUP BY station_id
UNION ALL
SELECT station_id, 'co' AS pollutant, CAST(count(co) AS BIGINT) AS valued_hours, CAST(count(*) FILTER (WHERE co > 10) AS BIGINT) AS exceed_hours FROM obs GROUP BY station_id
UNION ALL
SELECT station_id, 'o3' AS pollutant, CAST(count(o3) AS BIGINT) AS valued_hours, CAST(count(*) FILTER (WHERE o3 > 200) AS BIGINT) AS exceed_hours FROM obs GROUP BY station_id
