WITH parts AS (
  SELECT source_file, line_no, station,
    CASE WHEN (CASE WHEN isnan(TRY_CAST(year AS DOUBLE)) OR isinf(TRY_CAST(year AS DOUBLE)) THEN NULL ELSE TRY_CAST(year AS DOUBLE) END) = floor(CASE WHEN isnan(TRY_CAST(year AS DOUBLE)) OR isinf(TRY_CAST(year AS DOUBLE)) THEN NULL ELSE TRY_CAST(year AS DOUBLE) END) THEN TRY_CAST(CASE WHEN isnan(TRY_CAST(year AS DOUBLE)) OR isinf(TRY_CAST(year AS DOUBLE)) THEN NULL ELSE TRY_CAST(year AS DOUBLE) END AS INTEGER) END AS y, CASE WHEN (CASE WHEN isnan(TRY_CAST(month AS DOUBLE)) OR isinf(TRY_CAST(month AS DOUBLE)) THEN NULL ELSE TRY_CAST(month AS DOUBLE) END) = floor(CASE WHEN isnan(TRY_CAST(month AS DOUBLE)) OR isinf(TRY_CAST(month AS DOUBLE)) THEN NULL ELSE TRY_CAST(month AS DOUBLE) END) THEN TRY_CAST(CASE WHEN isnan(TRY_CAST(month AS DOUBLE)) OR isinf(TRY_CAST(month AS DOUBLE)) THEN NULL ELSE TRY_CAST(month AS DOUBLE) END AS INTEGER) END AS mo, CASE WHEN (CASE WHEN isnan(TRY_CAST(day AS DOUBLE)) OR isinf(TRY_CAST(day AS DOUBLE)) THEN NULL ELSE TRY_CAST(day AS DOUBLE) END) = floor(CASE WHEN isnan(TRY_CAST(day AS DOUBLE)) OR isinf(TRY_CAST(day AS DOUBLE)) THEN NULL ELSE TRY_CAST(day AS DOUBLE) END) THEN TRY_CAST(CASE WHEN isnan(TRY_CAST(day AS DOUBLE)) OR isinf(TRY_CAST(day AS DOUBLE)) THEN NULL ELSE TRY_CAST(day AS DOUBLE) END AS INTEGER) END AS d, CASE WHEN (CASE WHEN isnan(TRY_CAST(hour AS DOUBLE)) OR isinf(TRY_CAST(hour AS DOUBLE)) THEN NULL ELSE TRY_CAST(hour AS DOUBLE) END) = floor(CASE WHEN isnan(TRY_CAST(hour AS DOUBLE)) OR isinf(TRY_CAST(hour AS DOUBLE)) THEN NULL ELSE TRY_CAST(hour AS DOUBLE) END) THEN TRY_CAST(CASE WHEN isnan(TRY_CAST(hour AS DOUBLE)) OR isinf(TRY_CAST(hour AS DOUBLE)) THEN NULL ELSE TRY_CAST(hour AS DOUBLE) END AS INTEGER) END AS h,
    CASE WHEN (CASE WHEN isnan(TRY_CAST(pm2_5 AS DOUBLE)) OR isinf(TRY_CAST(pm2_5 AS DOUBLE)) THEN NULL ELSE TRY_CAST(pm2_5 AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(pm2_5 AS DOUBLE)) OR isinf(TRY_CAST(pm2_5 AS DOUBLE)) THEN NULL ELSE TRY_CAST(pm2_5 AS DOUBLE) END) END AS pm25,
    CASE WHEN (CASE WHEN isnan(TRY_CAST(pm10 AS DOUBLE)) OR isinf(TRY_CAST(pm10 AS DOUBLE)) THEN NULL ELSE TRY_CAST(pm10 AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(pm10 AS DOUBLE)) OR isinf(TRY_CAST(pm10 AS DOUBLE)) THEN NULL ELSE TRY_CAST(pm10 AS DOUBLE) END) END AS pm10,
    CASE WHEN (CASE WHEN isnan(TRY_CAST(so2 AS DOUBLE)) OR isinf(TRY_CAST(so2 AS DOUBLE)) THEN NULL ELSE TRY_CAST(so2 AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(so2 AS DOUBLE)) OR isinf(TRY_CAST(so2 AS DOUBLE)) THEN NULL ELSE TRY_CAST(so2 AS DOUBLE) END) END AS so2,
    CASE WHEN (CASE WHEN isnan(TRY_CAST(no2 AS DOUBLE)) OR isinf(TRY_CAST(no2 AS DOUBLE)) THEN NULL ELSE TRY_CAST(no2 AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(no2 AS DOUBLE)) OR isinf(TRY_CAST(no2 AS DOUBLE)) THEN NULL ELSE TRY_CAST(no2 AS DOUBLE) END) END AS no2,
    CASE WHEN (CASE WHEN isnan(TRY_CAST(co AS DOUBLE)) OR isinf(TRY_CAST(co AS DOUBLE)) THEN NULL ELSE TRY_CAST(co AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(co AS DOUBLE)) OR isinf(TRY_CAST(co AS DOUBLE)) THEN NULL ELSE TRY_CAST(co AS DOUBLE) END) END AS co,
    CASE WHEN (CASE WHEN isnan(TRY_CAST(o3 AS DOUBLE)) OR isinf(TRY_CAST(o3 AS DOUBLE)) THEN NULL ELSE TRY_CAST(o3 AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(o3 AS DOUBLE)) OR isinf(TRY_CAST(o3 AS DOUBLE)) THEN NULL ELSE TRY_CAST(o3 AS DOUBLE) END) END AS o3,
    CASE WHEN isnan(TRY_CAST(temp AS DOUBLE)) OR isinf(TRY_CAST(temp AS DOUBLE)) THEN NULL ELSE TRY_CAST(temp AS DOUBLE) END AS temp_local,
    CASE WHEN isnan(TRY_CAST(dewp AS DOUBLE)) OR isinf(TRY_CAST(dewp AS DOUBLE)) THEN NULL ELSE TRY_CAST(dewp AS DOUBLE) END AS dewp_local,
    CASE WHEN (CASE WHEN isnan(TRY_CAST(wspm AS DOUBLE)) OR isinf(TRY_CAST(wspm AS DOUBLE)) THEN NULL ELSE TRY_CAST(wspm AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(wspm AS DOUBLE)) OR isinf(TRY_CAST(wspm AS DOUBLE)) THEN NULL ELSE TRY_CAST(wspm AS DOUBLE) END) END AS wind_speed_local
  FROM raw_station_rows
),
parsed AS (
  SELECT source_file, line_no, station AS station_id,
    timezone('Asia/Shanghai', CAST(TRY_CAST(printf('%04d-%02d-%02d', y, mo, d) AS DATE) AS TIMESTAMP)) + h * INTERVAL 1 HOUR AS "timestamp",
    pm25, pm10, so2, no2, co, o3, temp_local, dewp_local, wind_speed_local
  FROM parts
),
annotated AS (
  SELECT *, CASE WHEN station_id IS NULL OR station_id = '' THEN 'missing_station'
                 WHEN "timestamp" IS NULL THEN 'invalid_time' END AS reason
  FROM parsed
),
st AS (SELECT DISTINCT station_id FROM annotated WHERE reason IS NULL)
SELECT st.station_id, coalesce(s.lat, 39.9042) AS lat, coalesce(s.lon, 116.4074) AS lon, s.site_name IS NOT NULL AS registered
FROM st LEFT JOIN monitor_sites s ON s.site_name = st.station_id
