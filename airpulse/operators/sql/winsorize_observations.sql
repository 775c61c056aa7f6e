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
b AS (SELECT quantile_cont(pm25, 0.01) AS pm25_lo, quantile_cont(pm25, 0.99) AS pm25_hi, quantile_cont(pm10, 0.01) AS pm10_lo, quantile_cont(pm10, 0.99) AS pm10_hi, quantile_cont(no2, 0.01) AS no2_lo, quantile_cont(no2, 0.99) AS no2_hi, quantile_cont(so2, 0.01) AS so2_lo, quantile_cont(so2, 0.99) AS so2_hi, quantile_cont(co, 0.01) AS co_lo, quantile_cont(co, 0.99) AS co_hi, quantile_cont(o3, 0.01) AS o3_lo, quantile_cont(o3, 0.99) AS o3_hi FROM obs)
SELECT "timestamp", station_id,
  CASE WHEN pm25 < b.pm25_lo THEN b.pm25_lo WHEN pm25 > b.pm25_hi THEN b.pm25_hi ELSE pm25 END AS pm25_viz,
  CASE WHEN pm10 < b.pm10_lo THEN b.pm10_lo WHEN pm10 > b.pm10_hi THEN b.pm10_hi ELSE pm10 END AS pm10_viz,
  CASE WHEN no2 < b.no2_lo THEN b.no2_lo WHEN no2 > b.no2_hi THEN b.no2_hi ELSE no2 END AS no2_viz,
  CASE WHEN so2 < b.so2_lo THEN b.so2_lo WHEN so2 > b.so2_hi THEN b.so2_hi ELSE so2 END AS so2_viz,
  CASE WHEN co < b.co_lo THEN b.co_lo WHEN co > b.co_hi THEN b.co_hi ELSE co END AS co_viz,
  CASE WHEN o3 < b.o3_lo THEN b.o3_lo WHEN o3 > b.o3_hi THEN b.o3_hi ELSE o3 END AS o3_viz
FROM obs, b
