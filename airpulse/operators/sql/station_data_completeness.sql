WITH c AS (
SELECT station_id, 'pm25' AS pollutant, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, CAST(count(*) AS BIGINT) AS hours, CAST(count(CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) AS BIGINT) AS valued_hours FROM hourly_observations GROUP BY ALL
UNION ALL
SELECT station_id, 'pm10' AS pollutant, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, CAST(count(*) AS BIGINT) AS hours, CAST(count(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) AS BIGINT) AS valued_hours FROM hourly_observations GROUP BY ALL
UNION ALL
SELECT station_id, 'no2' AS pollutant, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, CAST(count(*) AS BIGINT) AS hours, CAST(count(CASE WHEN isnan(no2) THEN NULL ELSE no2 END) AS BIGINT) AS valued_hours FROM hourly_observations GROUP BY ALL
UNION ALL
SELECT station_id, 'so2' AS pollutant, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, CAST(count(*) AS BIGINT) AS hours, CAST(count(CASE WHEN isnan(so2) THEN NULL ELSE so2 END) AS BIGINT) AS valued_hours FROM hourly_observations GROUP BY ALL
UNION ALL
SELECT station_id, 'co' AS pollutant, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, CAST(count(*) AS BIGINT) AS hours, CAST(count(CASE WHEN isnan(co) THEN NULL ELSE co END) AS BIGINT) AS valued_hours FROM hourly_observations GROUP BY ALL
UNION ALL
SELECT station_id, 'o3' AS pollutant, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, CAST(count(*) AS BIGINT) AS hours, CAST(count(CASE WHEN isnan(o3) THEN NULL ELSE o3 END) AS BIGINT) AS valued_hours FROM hourly_observations GROUP BY ALL
)
SELECT station_id, pollutant, day, hours, valued_hours, valued_hours / hours AS completeness FROM c
