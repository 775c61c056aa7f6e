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
sd AS (SELECT station_id, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, avg(pm25) AS m FROM obs GROUP BY ALL),
city AS (SELECT day, avg(m) AS value FROM sd WHERE m IS NOT NULL GROUP BY day),
ch AS (SELECT *, abs(value - lag(value) OVER (ORDER BY day)) AS change FROM city),
th AS (SELECT quantile_cont(value, 0.9) AS ht, quantile_cont(change, 0.95) AS st FROM ch ),
m AS (SELECT * FROM ch JOIN th ON TRUE)
SELECT day, 'heavy_pollution' AS event, 'PM25' || ' high day (' || printf('%.1f', value) || ')' AS description FROM m WHERE value >= ht
UNION ALL
SELECT day, 'sharp_shift' AS event, 'Rapid day-over-day shift (' || printf('%.1f', change) || ')' AS description FROM m WHERE change >= st
