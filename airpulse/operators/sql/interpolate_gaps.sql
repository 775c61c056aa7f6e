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
uniq AS (SELECT DISTINCT "timestamp", station_id, pm25, pm10, so2, no2, co, o3, temp_local, dewp_local, wind_speed_local FROM annotated WHERE reason IS NULL),
span AS (SELECT station_id, min("timestamp") AS lo, max("timestamp") AS hi FROM uniq GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS "timestamp" FROM span),
dense AS (SELECT grid."timestamp", grid.station_id, uniq.pm25, uniq.pm10, uniq.so2, uniq.no2, uniq.co, uniq.o3, uniq.temp_local, uniq.dewp_local, uniq.wind_speed_local FROM grid LEFT JOIN uniq USING (station_id, "timestamp")),
marks AS (SELECT *, last_value(CASE WHEN pm25 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm25_pt, last_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm25_pv, first_value(CASE WHEN pm25 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm25_nt, first_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm25_nv, last_value(CASE WHEN pm10 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm10_pt, last_value(pm10 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm10_pv, first_value(CASE WHEN pm10 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm10_nt, first_value(pm10 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm10_nv, last_value(CASE WHEN so2 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so2_pt, last_value(so2 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so2_pv, first_value(CASE WHEN so2 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS so2_nt, first_value(so2 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS so2_nv, last_value(CASE WHEN no2 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS no2_pt, last_value(no2 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS no2_pv, first_value(CASE WHEN no2 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS no2_nt, first_value(no2 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS no2_nv, last_value(CASE WHEN co IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS co_pt, last_value(co IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS co_pv, first_value(CASE WHEN co IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS co_nt, first_value(co IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS co_nv, last_value(CASE WHEN o3 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS o3_pt, last_value(o3 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS o3_pv, first_value(CASE WHEN o3 IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS o3_nt, first_value(o3 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS o3_nv, last_value(CASE WHEN temp_local IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_local_pt, last_value(temp_local IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_local_pv, first_value(CASE WHEN temp_local IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_local_nt, first_value(temp_local IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_local_nv, last_value(CASE WHEN dewp_local IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dewp_local_pt, last_value(dewp_local IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dewp_local_pv, first_value(CASE WHEN dewp_local IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS dewp_local_nt, first_value(dewp_local IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS dewp_local_nv, last_value(CASE WHEN wind_speed_local IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_speed_local_pt, last_value(wind_speed_local IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_speed_local_pv, first_value(CASE WHEN wind_speed_local IS NOT NULL THEN "timestamp" END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_speed_local_nt, first_value(wind_speed_local IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_speed_local_nv FROM dense),
filled AS (SELECT "timestamp", station_id, CASE WHEN pm25 IS NOT NULL THEN pm25 WHEN pm25_pt IS NOT NULL AND pm25_nt IS NOT NULL AND epoch_us("timestamp") - epoch_us(pm25_pt) <= 3 * 3600000000 THEN pm25_pv + (pm25_nv - pm25_pv) / CAST(epoch_us(pm25_nt) - epoch_us(pm25_pt) AS DOUBLE) * CAST(epoch_us("timestamp") - epoch_us(pm25_pt) AS DOUBLE) END AS pm25, CASE WHEN pm10 IS NOT NULL THEN pm10 WHEN pm10_pt IS NOT NULL AND pm10_nt IS NOT NULL AND epoch_us("timestamp") - epoch_us(pm10_pt) <= 3 * 3600000000 THEN pm10_pv + (pm10_nv - pm10_pv) / CAST(epoch_us(pm10_nt) - epoch_us(pm10_pt) AS DOUBLE) * CAST(epoch_us("timestamp") - epoch_us(pm10_pt) AS DOUBLE) END AS pm10, CASE WHEN so2 IS NOT NULL THEN so2 WHEN so2_pt IS NOT NULL AND so2_nt IS NOT NULL AND epoch_us("timestamp") - epoch_us(so2_pt) <= 3 * 3600000000 THEN so2_pv + (so2_nv - so2_pv) / CAST(epoch_us(so2_nt) - epoch_us(so2_pt) AS DOUBLE) * CAST(epoch_us("timestamp") - epoch_us(so2_pt) AS DOUBLE) END AS so2, CASE WHEN no2 IS NOT NULL THEN no2 WHEN no2_pt IS NOT NULL AND no2_nt IS NOT NULL AND epoch_us("timestamp") - epoch_us(no2_pt) <= 3 * 3600000000 THEN no2_pv + (no2_nv - no2_pv) / CAST(epoch_us(no2_nt) - epoch_us(no2_pt) AS DOUBLE) * CAST(epoch_us("timestamp") - epoch_us(no2_pt) AS DOUBLE) END AS no2, CASE WHEN co IS NOT NULL THEN co WHEN co_pt IS NOT NULL AND co_nt IS NOT NULL AND epoch_us("timestamp") - epoch_us(co_pt) <= 3 * 3600000000 THEN co_pv + (co_nv - co_pv) / CAST(epoch_us(co_nt) - epoch_us(co_pt) AS DOUBLE) * CAST(epoch_us("timestamp") - epoch_us(co_pt) AS DOUBLE) END AS co, CASE WHEN o3 IS NOT NULL THEN o3 WHEN o3_pt IS NOT NULL AND o3_nt IS NOT NULL AND epoch_us("timestamp") - epoch_us(o3_pt) <= 3 * 3600000000 THEN o3_pv + (o3_nv - o3_pv) / CAST(epoch_us(o3_nt) - epoch_us(o3_pt) AS DOUBLE) * CAST(epoch_us("timestamp") - epoch_us(o3_pt) AS DOUBLE) END AS o3, CASE WHEN temp_local IS NOT NULL THEN temp_local WHEN temp_local_pt IS NOT NULL AND temp_local_nt IS NOT NULL AND epoch_us("timestamp") - epoch_us(temp_local_pt) <= 3 * 3600000000 THEN temp_local_pv + (temp_local_nv - temp_local_pv) / CAST(epoch_us(temp_local_nt) - epoch_us(temp_local_pt) AS DOUBLE) * CAST(epoch_us("timestamp") - epoch_us(temp_local_pt) AS DOUBLE) END AS temp_local, CASE WHEN dewp_local IS NOT NULL THEN dewp_local WHEN dewp_local_pt IS NOT NULL AND dewp_local_nt IS NOT NULL AND epoch_us("timestamp") - epoch_us(dewp_local_pt) <= 3 * 3600000000 THEN dewp_local_pv + (dewp_local_nv - dewp_local_pv) / CAST(epoch_us(dewp_local_nt) - epoch_us(dewp_local_pt) AS DOUBLE) * CAST(epoch_us("timestamp") - epoch_us(dewp_local_pt) AS DOUBLE) END AS dewp_local, CASE WHEN wind_speed_local IS NOT NULL THEN wind_speed_local WHEN wind_speed_local_pt IS NOT NULL AND wind_speed_local_nt IS NOT NULL AND epoch_us("timestamp") - epoch_us(wind_speed_local_pt) <= 3 * 3600000000 THEN wind_speed_local_pv + (wind_speed_local_nv - wind_speed_local_pv) / CAST(epoch_us(wind_speed_local_nt) - epoch_us(wind_speed_local_pt) AS DOUBLE) * CAST(epoch_us("timestamp") - epoch_us(wind_speed_local_pt) AS DOUBLE) END AS wind_speed_local FROM marks)
SELECT * FROM filled
