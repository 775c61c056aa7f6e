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
SELECT 'pm25' AS var_x, 'pm25' AS var_y,
  CASE WHEN regr_count(pm25, pm25) >= 2 AND regr_sxx(pm25, pm25) > 0 AND regr_syy(pm25, pm25) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm25, pm25) / sqrt(regr_sxx(pm25, pm25) * regr_syy(pm25, pm25)))) END AS r,
  CAST(regr_count(pm25, pm25) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm25' AS var_x, 'pm10' AS var_y,
  CASE WHEN regr_count(pm10, pm25) >= 2 AND regr_sxx(pm10, pm25) > 0 AND regr_syy(pm10, pm25) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm10, pm25) / sqrt(regr_sxx(pm10, pm25) * regr_syy(pm10, pm25)))) END AS r,
  CAST(regr_count(pm10, pm25) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm25' AS var_x, 'no2' AS var_y,
  CASE WHEN regr_count(no2, pm25) >= 2 AND regr_sxx(no2, pm25) > 0 AND regr_syy(no2, pm25) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(no2, pm25) / sqrt(regr_sxx(no2, pm25) * regr_syy(no2, pm25)))) END AS r,
  CAST(regr_count(no2, pm25) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm25' AS var_x, 'so2' AS var_y,
  CASE WHEN regr_count(so2, pm25) >= 2 AND regr_sxx(so2, pm25) > 0 AND regr_syy(so2, pm25) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(so2, pm25) / sqrt(regr_sxx(so2, pm25) * regr_syy(so2, pm25)))) END AS r,
  CAST(regr_count(so2, pm25) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm25' AS var_x, 'co' AS var_y,
  CASE WHEN regr_count(co, pm25) >= 2 AND regr_sxx(co, pm25) > 0 AND regr_syy(co, pm25) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(co, pm25) / sqrt(regr_sxx(co, pm25) * regr_syy(co, pm25)))) END AS r,
  CAST(regr_count(co, pm25) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm25' AS var_x, 'o3' AS var_y,
  CASE WHEN regr_count(o3, pm25) >= 2 AND regr_sxx(o3, pm25) > 0 AND regr_syy(o3, pm25) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(o3, pm25) / sqrt(regr_sxx(o3, pm25) * regr_syy(o3, pm25)))) END AS r,
  CAST(regr_count(o3, pm25) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm25' AS var_x, 'temp' AS var_y,
  CASE WHEN regr_count(temp, pm25) >= 2 AND regr_sxx(temp, pm25) > 0 AND regr_syy(temp, pm25) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(temp, pm25) / sqrt(regr_sxx(temp, pm25) * regr_syy(temp, pm25)))) END AS r,
  CAST(regr_count(temp, pm25) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm25' AS var_x, 'humidity' AS var_y,
  CASE WHEN regr_count(humidity, pm25) >= 2 AND regr_sxx(humidity, pm25) > 0 AND regr_syy(humidity, pm25) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(humidity, pm25) / sqrt(regr_sxx(humidity, pm25) * regr_syy(humidity, pm25)))) END AS r,
  CAST(regr_count(humidity, pm25) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm25' AS var_x, 'wind_speed' AS var_y,
  CASE WHEN regr_count(wind_speed, pm25) >= 2 AND regr_sxx(wind_speed, pm25) > 0 AND regr_syy(wind_speed, pm25) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(wind_speed, pm25) / sqrt(regr_sxx(wind_speed, pm25) * regr_syy(wind_speed, pm25)))) END AS r,
  CAST(regr_count(wind_speed, pm25) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm10' AS var_x, 'pm25' AS var_y,
  CASE WHEN regr_count(pm25, pm10) >= 2 AND regr_sxx(pm25, pm10) > 0 AND regr_syy(pm25, pm10) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm25, pm10) / sqrt(regr_sxx(pm25, pm10) * regr_syy(pm25, pm10)))) END AS r,
  CAST(regr_count(pm25, pm10) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm10' AS var_x, 'pm10' AS var_y,
  CASE WHEN regr_count(pm10, pm10) >= 2 AND regr_sxx(pm10, pm10) > 0 AND regr_syy(pm10, pm10) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm10, pm10) / sqrt(regr_sxx(pm10, pm10) * regr_syy(pm10, pm10)))) END AS r,
  CAST(regr_count(pm10, pm10) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm10' AS var_x, 'no2' AS var_y,
  CASE WHEN regr_count(no2, pm10) >= 2 AND regr_sxx(no2, pm10) > 0 AND regr_syy(no2, pm10) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(no2, pm10) / sqrt(regr_sxx(no2, pm10) * regr_syy(no2, pm10)))) END AS r,
  CAST(regr_count(no2, pm10) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm10' AS var_x, 'so2' AS var_y,
  CASE WHEN regr_count(so2, pm10) >= 2 AND regr_sxx(so2, pm10) > 0 AND regr_syy(so2, pm10) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(so2, pm10) / sqrt(regr_sxx(so2, pm10) * regr_syy(so2, pm10)))) END AS r,
  CAST(regr_count(so2, pm10) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm10' AS var_x, 'co' AS var_y,
  CASE WHEN regr_count(co, pm10) >= 2 AND regr_sxx(co, pm10) > 0 AND regr_syy(co, pm10) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(co, pm10) / sqrt(regr_sxx(co, pm10) * regr_syy(co, pm10)))) END AS r,
  CAST(regr_count(co, pm10) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm10' AS var_x, 'o3' AS var_y,
  CASE WHEN regr_count(o3, pm10) >= 2 AND regr_sxx(o3, pm10) > 0 AND regr_syy(o3, pm10) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(o3, pm10) / sqrt(regr_sxx(o3, pm10) * regr_syy(o3, pm10)))) END AS r,
  CAST(regr_count(o3, pm10) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm10' AS var_x, 'temp' AS var_y,
  CASE WHEN regr_count(temp, pm10) >= 2 AND regr_sxx(temp, pm10) > 0 AND regr_syy(temp, pm10) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(temp, pm10) / sqrt(regr_sxx(temp, pm10) * regr_syy(temp, pm10)))) END AS r,
  CAST(regr_count(temp, pm10) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm10' AS var_x, 'humidity' AS var_y,
  CASE WHEN regr_count(humidity, pm10) >= 2 AND regr_sxx(humidity, pm10) > 0 AND regr_syy(humidity, pm10) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(humidity, pm10) / sqrt(regr_sxx(humidity, pm10) * regr_syy(humidity, pm10)))) END AS r,
  CAST(regr_count(humidity, pm10) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'pm10' AS var_x, 'wind_speed' AS var_y,
  CASE WHEN regr_count(wind_speed, pm10) >= 2 AND regr_sxx(wind_speed, pm10) > 0 AND regr_syy(wind_speed, pm10) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(wind_speed, pm10) / sqrt(regr_sxx(wind_speed, pm10) * regr_syy(wind_speed, pm10)))) END AS r,
  CAST(regr_count(wind_speed, pm10) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'no2' AS var_x, 'pm25' AS var_y,
  CASE WHEN regr_count(pm25, no2) >= 2 AND regr_sxx(pm25, no2) > 0 AND regr_syy(pm25, no2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm25, no2) / sqrt(regr_sxx(pm25, no2) * regr_syy(pm25, no2)))) END AS r,
  CAST(regr_count(pm25, no2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'no2' AS var_x, 'pm10' AS var_y,
  CASE WHEN regr_count(pm10, no2) >= 2 AND regr_sxx(pm10, no2) > 0 AND regr_syy(pm10, no2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm10, no2) / sqrt(regr_sxx(pm10, no2) * regr_syy(pm10, no2)))) END AS r,
  CAST(regr_count(pm10, no2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'no2' AS var_x, 'no2' AS var_y,
  CASE WHEN regr_count(no2, no2) >= 2 AND regr_sxx(no2, no2) > 0 AND regr_syy(no2, no2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(no2, no2) / sqrt(regr_sxx(no2, no2) * regr_syy(no2, no2)))) END AS r,
  CAST(regr_count(no2, no2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'no2' AS var_x, 'so2' AS var_y,
  CASE WHEN regr_count(so2, no2) >= 2 AND regr_sxx(so2, no2) > 0 AND regr_syy(so2, no2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(so2, no2) / sqrt(regr_sxx(so2, no2) * regr_syy(so2, no2)))) END AS r,
  CAST(regr_count(so2, no2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'no2' AS var_x, 'co' AS var_y,
  CASE WHEN regr_count(co, no2) >= 2 AND regr_sxx(co, no2) > 0 AND regr_syy(co, no2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(co, no2) / sqrt(regr_sxx(co, no2) * regr_syy(co, no2)))) END AS r,
  CAST(regr_count(co, no2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'no2' AS var_x, 'o3' AS var_y,
  CASE WHEN regr_count(o3, no2) >= 2 AND regr_sxx(o3, no2) > 0 AND regr_syy(o3, no2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(o3, no2) / sqrt(regr_sxx(o3, no2) * regr_syy(o3, no2)))) END AS r,
  CAST(regr_count(o3, no2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'no2' AS var_x, 'temp' AS var_y,
  CASE WHEN regr_count(temp, no2) >= 2 AND regr_sxx(temp, no2) > 0 AND regr_syy(temp, no2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(temp, no2) / sqrt(regr_sxx(temp, no2) * regr_syy(temp, no2)))) END AS r,
  CAST(regr_count(temp, no2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'no2' AS var_x, 'humidity' AS var_y,
  CASE WHEN regr_count(humidity, no2) >= 2 AND regr_sxx(humidity, no2) > 0 AND regr_syy(humidity, no2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(humidity, no2) / sqrt(regr_sxx(humidity, no2) * regr_syy(humidity, no2)))) END AS r,
  CAST(regr_count(humidity, no2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'no2' AS var_x, 'wind_speed' AS var_y,
  CASE WHEN regr_count(wind_speed, no2) >= 2 AND regr_sxx(wind_speed, no2) > 0 AND regr_syy(wind_speed, no2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(wind_speed, no2) / sqrt(regr_sxx(wind_speed, no2) * regr_syy(wind_speed, no2)))) END AS r,
  CAST(regr_count(wind_speed, no2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'so2' AS var_x, 'pm25' AS var_y,
  CASE WHEN regr_count(pm25, so2) >= 2 AND regr_sxx(pm25, so2) > 0 AND regr_syy(pm25, so2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm25, so2) / sqrt(regr_sxx(pm25, so2) * regr_syy(pm25, so2)))) END AS r,
  CAST(regr_count(pm25, so2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'so2' AS var_x, 'pm10' AS var_y,
  CASE WHEN regr_count(pm10, so2) >= 2 AND regr_sxx(pm10, so2) > 0 AND regr_syy(pm10, so2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm10, so2) / sqrt(regr_sxx(pm10, so2) * regr_syy(pm10, so2)))) END AS r,
  CAST(regr_count(pm10, so2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'so2' AS var_x, 'no2' AS var_y,
  CASE WHEN regr_count(no2, so2) >= 2 AND regr_sxx(no2, so2) > 0 AND regr_syy(no2, so2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(no2, so2) / sqrt(regr_sxx(no2, so2) * regr_syy(no2, so2)))) END AS r,
  CAST(regr_count(no2, so2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'so2' AS var_x, 'so2' AS var_y,
  CASE WHEN regr_count(so2, so2) >= 2 AND regr_sxx(so2, so2) > 0 AND regr_syy(so2, so2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(so2, so2) / sqrt(regr_sxx(so2, so2) * regr_syy(so2, so2)))) END AS r,
  CAST(regr_count(so2, so2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'so2' AS var_x, 'co' AS var_y,
  CASE WHEN regr_count(co, so2) >= 2 AND regr_sxx(co, so2) > 0 AND regr_syy(co, so2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(co, so2) / sqrt(regr_sxx(co, so2) * regr_syy(co, so2)))) END AS r,
  CAST(regr_count(co, so2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'so2' AS var_x, 'o3' AS var_y,
  CASE WHEN regr_count(o3, so2) >= 2 AND regr_sxx(o3, so2) > 0 AND regr_syy(o3, so2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(o3, so2) / sqrt(regr_sxx(o3, so2) * regr_syy(o3, so2)))) END AS r,
  CAST(regr_count(o3, so2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'so2' AS var_x, 'temp' AS var_y,
  CASE WHEN regr_count(temp, so2) >= 2 AND regr_sxx(temp, so2) > 0 AND regr_syy(temp, so2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(temp, so2) / sqrt(regr_sxx(temp, so2) * regr_syy(temp, so2)))) END AS r,
  CAST(regr_count(temp, so2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'so2' AS var_x, 'humidity' AS var_y,
  CASE WHEN regr_count(humidity, so2) >= 2 AND regr_sxx(humidity, so2) > 0 AND regr_syy(humidity, so2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(humidity, so2) / sqrt(regr_sxx(humidity, so2) * regr_syy(humidity, so2)))) END AS r,
  CAST(regr_count(humidity, so2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'so2' AS var_x, 'wind_speed' AS var_y,
  CASE WHEN regr_count(wind_speed, so2) >= 2 AND regr_sxx(wind_speed, so2) > 0 AND regr_syy(wind_speed, so2) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(wind_speed, so2) / sqrt(regr_sxx(wind_speed, so2) * regr_syy(wind_speed, so2)))) END AS r,
  CAST(regr_count(wind_speed, so2) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'co' AS var_x, 'pm25' AS var_y,
  CASE WHEN regr_count(pm25, co) >= 2 AND regr_sxx(pm25, co) > 0 AND regr_syy(pm25, co) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm25, co) / sqrt(regr_sxx(pm25, co) * regr_syy(pm25, co)))) END AS r,
  CAST(regr_count(pm25, co) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'co' AS var_x, 'pm10' AS var_y,
  CASE WHEN regr_count(pm10, co) >= 2 AND regr_sxx(pm10, co) > 0 AND regr_syy(pm10, co) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm10, co) / sqrt(regr_sxx(pm10, co) * regr_syy(pm10, co)))) END AS r,
  CAST(regr_count(pm10, co) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'co' AS var_x, 'no2' AS var_y,
  CASE WHEN regr_count(no2, co) >= 2 AND regr_sxx(no2, co) > 0 AND regr_syy(no2, co) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(no2, co) / sqrt(regr_sxx(no2, co) * regr_syy(no2, co)))) END AS r,
  CAST(regr_count(no2, co) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'co' AS var_x, 'so2' AS var_y,
  CASE WHEN regr_count(so2, co) >= 2 AND regr_sxx(so2, co) > 0 AND regr_syy(so2, co) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(so2, co) / sqrt(regr_sxx(so2, co) * regr_syy(so2, co)))) END AS r,
  CAST(regr_count(so2, co) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'co' AS var_x, 'co' AS var_y,
  CASE WHEN regr_count(co, co) >= 2 AND regr_sxx(co, co) > 0 AND regr_syy(co, co) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(co, co) / sqrt(regr_sxx(co, co) * regr_syy(co, co)))) END AS r,
  CAST(regr_count(co, co) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'co' AS var_x, 'o3' AS var_y,
  CASE WHEN regr_count(o3, co) >= 2 AND regr_sxx(o3, co) > 0 AND regr_syy(o3, co) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(o3, co) / sqrt(regr_sxx(o3, co) * regr_syy(o3, co)))) END AS r,
  CAST(regr_count(o3, co) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'co' AS var_x, 'temp' AS var_y,
  CASE WHEN regr_count(temp, co) >= 2 AND regr_sxx(temp, co) > 0 AND regr_syy(temp, co) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(temp, co) / sqrt(regr_sxx(temp, co) * regr_syy(temp, co)))) END AS r,
  CAST(regr_count(temp, co) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'co' AS var_x, 'humidity' AS var_y,
  CASE WHEN regr_count(humidity, co) >= 2 AND regr_sxx(humidity, co) > 0 AND regr_syy(humidity, co) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(humidity, co) / sqrt(regr_sxx(humidity, co) * regr_syy(humidity, co)))) END AS r,
  CAST(regr_count(humidity, co) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'co' AS var_x, 'wind_speed' AS var_y,
  CASE WHEN regr_count(wind_speed, co) >= 2 AND regr_sxx(wind_speed, co) > 0 AND regr_syy(wind_speed, co) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(wind_speed, co) / sqrt(regr_sxx(wind_speed, co) * regr_syy(wind_speed, co)))) END AS r,
  CAST(regr_count(wind_speed, co) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'o3' AS var_x, 'pm25' AS var_y,
  CASE WHEN regr_count(pm25, o3) >= 2 AND regr_sxx(pm25, o3) > 0 AND regr_syy(pm25, o3) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm25, o3) / sqrt(regr_sxx(pm25, o3) * regr_syy(pm25, o3)))) END AS r,
  CAST(regr_count(pm25, o3) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'o3' AS var_x, 'pm10' AS var_y,
  CASE WHEN regr_count(pm10, o3) >= 2 AND regr_sxx(pm10, o3) > 0 AND regr_syy(pm10, o3) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm10, o3) / sqrt(regr_sxx(pm10, o3) * regr_syy(pm10, o3)))) END AS r,
  CAST(regr_count(pm10, o3) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'o3' AS var_x, 'no2' AS var_y,
  CASE WHEN regr_count(no2, o3) >= 2 AND regr_sxx(no2, o3) > 0 AND regr_syy(no2, o3) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(no2, o3) / sqrt(regr_sxx(no2, o3) * regr_syy(no2, o3)))) END AS r,
  CAST(regr_count(no2, o3) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'o3' AS var_x, 'so2' AS var_y,
  CASE WHEN regr_count(so2, o3) >= 2 AND regr_sxx(so2, o3) > 0 AND regr_syy(so2, o3) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(so2, o3) / sqrt(regr_sxx(so2, o3) * regr_syy(so2, o3)))) END AS r,
  CAST(regr_count(so2, o3) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'o3' AS var_x, 'co' AS var_y,
  CASE WHEN regr_count(co, o3) >= 2 AND regr_sxx(co, o3) > 0 AND regr_syy(co, o3) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(co, o3) / sqrt(regr_sxx(co, o3) * regr_syy(co, o3)))) END AS r,
  CAST(regr_count(co, o3) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'o3' AS var_x, 'o3' AS var_y,
  CASE WHEN regr_count(o3, o3) >= 2 AND regr_sxx(o3, o3) > 0 AND regr_syy(o3, o3) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(o3, o3) / sqrt(regr_sxx(o3, o3) * regr_syy(o3, o3)))) END AS r,
  CAST(regr_count(o3, o3) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'o3' AS var_x, 'temp' AS var_y,
  CASE WHEN regr_count(temp, o3) >= 2 AND regr_sxx(temp, o3) > 0 AND regr_syy(temp, o3) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(temp, o3) / sqrt(regr_sxx(temp, o3) * regr_syy(temp, o3)))) END AS r,
  CAST(regr_count(temp, o3) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'o3' AS var_x, 'humidity' AS var_y,
  CASE WHEN regr_count(humidity, o3) >= 2 AND regr_sxx(humidity, o3) > 0 AND regr_syy(humidity, o3) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(humidity, o3) / sqrt(regr_sxx(humidity, o3) * regr_syy(humidity, o3)))) END AS r,
  CAST(regr_count(humidity, o3) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'o3' AS var_x, 'wind_speed' AS var_y,
  CASE WHEN regr_count(wind_speed, o3) >= 2 AND regr_sxx(wind_speed, o3) > 0 AND regr_syy(wind_speed, o3) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(wind_speed, o3) / sqrt(regr_sxx(wind_speed, o3) * regr_syy(wind_speed, o3)))) END AS r,
  CAST(regr_count(wind_speed, o3) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'temp' AS var_x, 'pm25' AS var_y,
  CASE WHEN regr_count(pm25, temp) >= 2 AND regr_sxx(pm25, temp) > 0 AND regr_syy(pm25, temp) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm25, temp) / sqrt(regr_sxx(pm25, temp) * regr_syy(pm25, temp)))) END AS r,
  CAST(regr_count(pm25, temp) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'temp' AS var_x, 'pm10' AS var_y,
  CASE WHEN regr_count(pm10, temp) >= 2 AND regr_sxx(pm10, temp) > 0 AND regr_syy(pm10, temp) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm10, temp) / sqrt(regr_sxx(pm10, temp) * regr_syy(pm10, temp)))) END AS r,
  CAST(regr_count(pm10, temp) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'temp' AS var_x, 'no2' AS var_y,
  CASE WHEN regr_count(no2, temp) >= 2 AND regr_sxx(no2, temp) > 0 AND regr_syy(no2, temp) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(no2, temp) / sqrt(regr_sxx(no2, temp) * regr_syy(no2, temp)))) END AS r,
  CAST(regr_count(no2, temp) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'temp' AS var_x, 'so2' AS var_y,
  CASE WHEN regr_count(so2, temp) >= 2 AND regr_sxx(so2, temp) > 0 AND regr_syy(so2, temp) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(so2, temp) / sqrt(regr_sxx(so2, temp) * regr_syy(so2, temp)))) END AS r,
  CAST(regr_count(so2, temp) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'temp' AS var_x, 'co' AS var_y,
  CASE WHEN regr_count(co, temp) >= 2 AND regr_sxx(co, temp) > 0 AND regr_syy(co, temp) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(co, temp) / sqrt(regr_sxx(co, temp) * regr_syy(co, temp)))) END AS r,
  CAST(regr_count(co, temp) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'temp' AS var_x, 'o3' AS var_y,
  CASE WHEN regr_count(o3, temp) >= 2 AND regr_sxx(o3, temp) > 0 AND regr_syy(o3, temp) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(o3, temp) / sqrt(regr_sxx(o3, temp) * regr_syy(o3, temp)))) END AS r,
  CAST(regr_count(o3, temp) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'temp' AS var_x, 'temp' AS var_y,
  CASE WHEN regr_count(temp, temp) >= 2 AND regr_sxx(temp, temp) > 0 AND regr_syy(temp, temp) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(temp, temp) / sqrt(regr_sxx(temp, temp) * regr_syy(temp, temp)))) END AS r,
  CAST(regr_count(temp, temp) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'temp' AS var_x, 'humidity' AS var_y,
  CASE WHEN regr_count(humidity, temp) >= 2 AND regr_sxx(humidity, temp) > 0 AND regr_syy(humidity, temp) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(humidity, temp) / sqrt(regr_sxx(humidity, temp) * regr_syy(humidity, temp)))) END AS r,
  CAST(regr_count(humidity, temp) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'temp' AS var_x, 'wind_speed' AS var_y,
  CASE WHEN regr_count(wind_speed, temp) >= 2 AND regr_sxx(wind_speed, temp) > 0 AND regr_syy(wind_speed, temp) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(wind_speed, temp) / sqrt(regr_sxx(wind_speed, temp) * regr_syy(wind_speed, temp)))) END AS r,
  CAST(regr_count(wind_speed, temp) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'humidity' AS var_x, 'pm25' AS var_y,
  CASE WHEN regr_count(pm25, humidity) >= 2 AND regr_sxx(pm25, humidity) > 0 AND regr_syy(pm25, humidity) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm25, humidity) / sqrt(regr_sxx(pm25, humidity) * regr_syy(pm25, humidity)))) END AS r,
  CAST(regr_count(pm25, humidity) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'humidity' AS var_x, 'pm10' AS var_y,
  CASE WHEN regr_count(pm10, humidity) >= 2 AND regr_sxx(pm10, humidity) > 0 AND regr_syy(pm10, humidity) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm10, humidity) / sqrt(regr_sxx(pm10, humidity) * regr_syy(pm10, humidity)))) END AS r,
  CAST(regr_count(pm10, humidity) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'humidity' AS var_x, 'no2' AS var_y,
  CASE WHEN regr_count(no2, humidity) >= 2 AND regr_sxx(no2, humidity) > 0 AND regr_syy(no2, humidity) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(no2, humidity) / sqrt(regr_sxx(no2, humidity) * regr_syy(no2, humidity)))) END AS r,
  CAST(regr_count(no2, humidity) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'humidity' AS var_x, 'so2' AS var_y,
  CASE WHEN regr_count(so2, humidity) >= 2 AND regr_sxx(so2, humidity) > 0 AND regr_syy(so2, humidity) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(so2, humidity) / sqrt(regr_sxx(so2, humidity) * regr_syy(so2, humidity)))) END AS r,
  CAST(regr_count(so2, humidity) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'humidity' AS var_x, 'co' AS var_y,
  CASE WHEN regr_count(co, humidity) >= 2 AND regr_sxx(co, humidity) > 0 AND regr_syy(co, humidity) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(co, humidity) / sqrt(regr_sxx(co, humidity) * regr_syy(co, humidity)))) END AS r,
  CAST(regr_count(co, humidity) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'humidity' AS var_x, 'o3' AS var_y,
  CASE WHEN regr_count(o3, humidity) >= 2 AND regr_sxx(o3, humidity) > 0 AND regr_syy(o3, humidity) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(o3, humidity) / sqrt(regr_sxx(o3, humidity) * regr_syy(o3, humidity)))) END AS r,
  CAST(regr_count(o3, humidity) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'humidity' AS var_x, 'temp' AS var_y,
  CASE WHEN regr_count(temp, humidity) >= 2 AND regr_sxx(temp, humidity) > 0 AND regr_syy(temp, humidity) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(temp, humidity) / sqrt(regr_sxx(temp, humidity) * regr_syy(temp, humidity)))) END AS r,
  CAST(regr_count(temp, humidity) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'humidity' AS var_x, 'humidity' AS var_y,
  CASE WHEN regr_count(humidity, humidity) >= 2 AND regr_sxx(humidity, humidity) > 0 AND regr_syy(humidity, humidity) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(humidity, humidity) / sqrt(regr_sxx(humidity, humidity) * regr_syy(humidity, humidity)))) END AS r,
  CAST(regr_count(humidity, humidity) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'humidity' AS var_x, 'wind_speed' AS var_y,
  CASE WHEN regr_count(wind_speed, humidity) >= 2 AND regr_sxx(wind_speed, humidity) > 0 AND regr_syy(wind_speed, humidity) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(wind_speed, humidity) / sqrt(regr_sxx(wind_speed, humidity) * regr_syy(wind_speed, humidity)))) END AS r,
  CAST(regr_count(wind_speed, humidity) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'wind_speed' AS var_x, 'pm25' AS var_y,
  CASE WHEN regr_count(pm25, wind_speed) >= 2 AND regr_sxx(pm25, wind_speed) > 0 AND regr_syy(pm25, wind_speed) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm25, wind_speed) / sqrt(regr_sxx(pm25, wind_speed) * regr_syy(pm25, wind_speed)))) END AS r,
  CAST(regr_count(pm25, wind_speed) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'wind_speed' AS var_x, 'pm10' AS var_y,
  CASE WHEN regr_count(pm10, wind_speed) >= 2 AND regr_sxx(pm10, wind_speed) > 0 AND regr_syy(pm10, wind_speed) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(pm10, wind_speed) / sqrt(regr_sxx(pm10, wind_speed) * regr_syy(pm10, wind_speed)))) END AS r,
  CAST(regr_count(pm10, wind_speed) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'wind_speed' AS var_x, 'no2' AS var_y,
  CASE WHEN regr_count(no2, wind_speed) >= 2 AND regr_sxx(no2, wind_speed) > 0 AND regr_syy(no2, wind_speed) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(no2, wind_speed) / sqrt(regr_sxx(no2, wind_speed) * regr_syy(no2, wind_speed)))) END AS r,
  CAST(regr_count(no2, wind_speed) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'wind_speed' AS var_x, 'so2' AS var_y,
  CASE WHEN regr_count(so2, wind_speed) >= 2 AND regr_sxx(so2, wind_speed) > 0 AND regr_syy(so2, wind_speed) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(so2, wind_speed) / sqrt(regr_sxx(so2, wind_speed) * regr_syy(so2, wind_speed)))) END AS r,
  CAST(regr_count(so2, wind_speed) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'wind_speed' AS var_x, 'co' AS var_y,
  CASE WHEN regr_count(co, wind_speed) >= 2 AND regr_sxx(co, wind_speed) > 0 AND regr_syy(co, wind_speed) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(co, wind_speed) / sqrt(regr_sxx(co, wind_speed) * regr_syy(co, wind_speed)))) END AS r,
  CAST(regr_count(co, wind_speed) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'wind_speed' AS var_x, 'o3' AS var_y,
  CASE WHEN regr_count(o3, wind_speed) >= 2 AND regr_sxx(o3, wind_speed) > 0 AND regr_syy(o3, wind_speed) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(o3, wind_speed) / sqrt(regr_sxx(o3, wind_speed) * regr_syy(o3, wind_speed)))) END AS r,
  CAST(regr_count(o3, wind_speed) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'wind_speed' AS var_x, 'temp' AS var_y,
  CASE WHEN regr_count(temp, wind_speed) >= 2 AND regr_sxx(temp, wind_speed) > 0 AND regr_syy(temp, wind_speed) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(temp, wind_speed) / sqrt(regr_sxx(temp, wind_speed) * regr_syy(temp, wind_speed)))) END AS r,
  CAST(regr_count(temp, wind_speed) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'wind_speed' AS var_x, 'humidity' AS var_y,
  CASE WHEN regr_count(humidity, wind_speed) >= 2 AND regr_sxx(humidity, wind_speed) > 0 AND regr_syy(humidity, wind_speed) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(humidity, wind_speed) / sqrt(regr_sxx(humidity, wind_speed) * regr_syy(humidity, wind_speed)))) END AS r,
  CAST(regr_count(humidity, wind_speed) AS BIGINT) AS pairs FROM obs
UNION ALL
SELECT 'wind_speed' AS var_x, 'wind_speed' AS var_y,
  CASE WHEN regr_count(wind_speed, wind_speed) >= 2 AND regr_sxx(wind_speed, wind_speed) > 0 AND regr_syy(wind_speed, wind_speed) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(wind_speed, wind_speed) / sqrt(regr_sxx(wind_speed, wind_speed) * regr_syy(wind_speed, wind_speed)))) END AS r,
  CAST(regr_count(wind_speed, wind_speed) AS BIGINT) AS pairs FROM obs
