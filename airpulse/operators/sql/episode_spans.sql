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
sd AS (SELECT 'pm25' AS pollutant, station_id, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, avg(pm25) AS m FROM obs GROUP BY ALL UNION ALL SELECT 'pm10' AS pollutant, station_id, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, avg(pm10) AS m FROM obs GROUP BY ALL UNION ALL SELECT 'no2' AS pollutant, station_id, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, avg(no2) AS m FROM obs GROUP BY ALL UNION ALL SELECT 'so2' AS pollutant, station_id, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, avg(so2) AS m FROM obs GROUP BY ALL UNION ALL SELECT 'co' AS pollutant, station_id, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, avg(co) AS m FROM obs GROUP BY ALL UNION ALL SELECT 'o3' AS pollutant, station_id, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, avg(o3) AS m FROM obs GROUP BY ALL),
city AS (SELECT pollutant, day, avg(m) AS value, CAST(count(*) AS BIGINT) AS stations FROM sd WHERE m IS NOT NULL GROUP BY pollutant, day),
ch AS (SELECT *, abs(value - lag(value) OVER (PARTITION BY pollutant ORDER BY day)) AS change FROM city),
th AS (SELECT pollutant, quantile_cont(value, 0.9) AS ht, quantile_cont(change, 0.95) AS st FROM ch GROUP BY pollutant),
m AS (SELECT * FROM ch JOIN th USING (pollutant)),
heavy AS (SELECT pollutant, day, value FROM m WHERE value >= ht),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY pollutant ORDER BY day) - 1 AS INTEGER) AS run FROM heavy)
SELECT pollutant, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS days,
  arg_max(day, (value, day)) AS peak_day, max(value) AS peak_value
FROM runs GROUP BY pollutant, run
