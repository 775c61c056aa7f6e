WITH lens AS (
  SELECT payload_id, fetched_at, payload,
    CAST(json_array_length(payload, '$.hourly.time') AS BIGINT) AS n
  FROM weather_archive_payloads
  WHERE json_type(payload, '$.hourly.time') = 'ARRAY' AND json_type(payload, '$.hourly.temperature_2m') = 'ARRAY'
    AND json_type(payload, '$.hourly.relative_humidity_2m') = 'ARRAY' AND json_type(payload, '$.hourly.wind_speed_10m') = 'ARRAY'
    AND json_array_length(payload, '$.hourly.temperature_2m') = json_array_length(payload, '$.hourly.time')
    AND json_array_length(payload, '$.hourly.relative_humidity_2m') = json_array_length(payload, '$.hourly.time')
    AND json_array_length(payload, '$.hourly.wind_speed_10m') = json_array_length(payload, '$.hourly.time')
),
elems AS (
  SELECT payload_id, fetched_at, CAST(i AS INTEGER) AS position,
    json_extract_string(payload, '$.hourly.time[' || i || ']') AS t,
    json_extract_string(payload, '$.hourly.temperature_2m[' || i || ']') AS a,
    json_extract_string(payload, '$.hourly.relative_humidity_2m[' || i || ']') AS b,
    json_extract_string(payload, '$.hourly.wind_speed_10m[' || i || ']') AS c
  FROM lens, range(n) r(i)
),
hours AS (
  SELECT payload_id, fetched_at, position,
    CASE WHEN regexp_matches(t, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(:\d{2})?$') THEN timezone('Asia/Shanghai', TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP)) END AS "timestamp",
    CASE WHEN isnan(TRY_CAST(a AS DOUBLE)) OR isinf(TRY_CAST(a AS DOUBLE)) THEN NULL ELSE TRY_CAST(a AS DOUBLE) END AS temp_api, CASE WHEN isnan(TRY_CAST(b AS DOUBLE)) OR isinf(TRY_CAST(b AS DOUBLE)) THEN NULL ELSE TRY_CAST(b AS DOUBLE) END AS humidity_api, CASE WHEN isnan(TRY_CAST(c AS DOUBLE)) OR isinf(TRY_CAST(c AS DOUBLE)) THEN NULL ELSE TRY_CAST(c AS DOUBLE) END AS wind_speed_api
  FROM elems
),
city AS (
  SELECT "timestamp", temp_api, humidity_api, wind_speed_api, payload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY "timestamp" ORDER BY fetched_at DESC, payload_id DESC, position DESC) AS rn
    FROM hours WHERE "timestamp" IS NOT NULL) WHERE rn = 1
)
SELECT * FROM city
