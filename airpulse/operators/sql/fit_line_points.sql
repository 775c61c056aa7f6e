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
fit AS (
  SELECT CAST(regr_count(pm25, temp) AS BIGINT) AS pairs,
    CASE WHEN regr_count(pm25, temp) >= 2 AND regr_sxx(pm25, temp) > 0 THEN regr_sxy(pm25, temp) / regr_sxx(pm25, temp) END AS slope,
    CASE WHEN regr_count(pm25, temp) >= 2 AND regr_sxx(pm25, temp) > 0
         THEN regr_avgy(pm25, temp) - regr_sxy(pm25, temp) / regr_sxx(pm25, temp) * regr_avgx(pm25, temp) END AS intercept,
    min(CASE WHEN pm25 IS NOT NULL THEN temp END) AS x_min,
    max(CASE WHEN pm25 IS NOT NULL THEN temp END) AS x_max
  FROM obs
)
SELECT CAST(i AS INTEGER) AS point_no, x_min + i * ((x_max - x_min) / 99.0) AS x,
  intercept + slope * (x_min + i * ((x_max - x_min) / 99.0)) AS y_fit
FROM fit, range(100) r(i) WHERE slope IS NOT NULL
