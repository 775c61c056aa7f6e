WITH e AS (
  SELECT payload_id, fetched_at, json_extract(payload, '$.results[' || i || ']') AS j
  FROM feed_location_payloads, range(CAST(json_array_length(payload, '$.results') AS BIGINT)) r(i)
  WHERE json_valid(payload) AND json_type(payload, '$.results') = 'ARRAY'
),
locs AS (
  SELECT payload_id, fetched_at, TRY_CAST(CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.id') AS VARCHAR) END AS BIGINT) AS location_id,
    CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.id') AS VARCHAR) END AS id_text, CASE json_type(j, '$.name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.name') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.name') AS VARCHAR) END AS name,
    TRY_CAST(json_extract_string(j, '$.coordinates.latitude') AS DOUBLE) AS lat,
    TRY_CAST(json_extract_string(j, '$.coordinates.longitude') AS DOUBLE) AS lon
  FROM e
),
feed_locations AS (
  SELECT payload_id, fetched_at, location_id,
    CASE WHEN name IS NOT NULL AND name <> '' THEN name ELSE 'location_' || CAST(location_id AS VARCHAR) END AS station_name,
    lat, lon
  FROM locs WHERE regexp_matches(id_text, '^-?\d+$') AND location_id IS NOT NULL AND location_id <> 0
),
directory AS (
  SELECT location_id, station_name, lat, lon, fetched_at AS listed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM feed_locations
  ) WHERE rn = 1
),
u AS (
  SELECT payload_id, any_value(location_id) AS location_id, any_value(fetched_at) AS fetched_at, any_value(payload) AS payload
  FROM feed_measurement_payloads GROUP BY payload_id
),
re AS (
  SELECT payload_id, location_id, fetched_at, CAST(i AS INTEGER) AS result_no, json_extract(payload, '$.results[' || i || ']') AS j
  FROM u, range(CAST(json_array_length(payload, '$.results') AS BIGINT)) r(i)
  WHERE json_valid(payload) AND json_type(payload, '$.results') = 'ARRAY'
),
f AS (
  SELECT payload_id, location_id, fetched_at, result_no,
    CASE json_type(j, '$.parameter') WHEN 'VARCHAR' THEN json_extract_string(j, '$.parameter') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.parameter') AS VARCHAR) END AS p, CASE json_type(j, '$.value') WHEN 'VARCHAR' THEN json_extract_string(j, '$.value') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.value') AS VARCHAR) END AS v,
    CASE json_type(j, '$.datetime') WHEN 'VARCHAR' THEN json_extract_string(j, '$.datetime') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.datetime') AS VARCHAR) END AS t1, CASE json_type(j, '$.date') WHEN 'VARCHAR' THEN json_extract_string(j, '$.date') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.date') AS VARCHAR) END AS t2, CASE json_type(j, '$.period') WHEN 'VARCHAR' THEN json_extract_string(j, '$.period') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.period') AS VARCHAR) END AS t3
  FROM re
),
g AS (
  SELECT *, CASE WHEN (t1 IS NOT NULL AND trim(t1) NOT IN ('', '{}', '[]')) THEN t1 WHEN (t2 IS NOT NULL AND trim(t2) NOT IN ('', '{}', '[]')) THEN t2 WHEN (t3 IS NOT NULL AND trim(t3) NOT IN ('', '{}', '[]')) THEN t3 END AS t
  FROM f
),
h AS (
  SELECT *,
    CASE WHEN starts_with(t, '{') THEN CASE json_type(t, '$.utc') WHEN 'VARCHAR' THEN json_extract_string(t, '$.utc') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.utc') AS VARCHAR) END END AS tu,
    CASE WHEN starts_with(t, '{') THEN CASE json_type(t, '$.local') WHEN 'VARCHAR' THEN json_extract_string(t, '$.local') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.local') AS VARCHAR) END END AS tl
  FROM g
),
k AS (
  SELECT *,
    CASE WHEN starts_with(t, '{') THEN (CASE WHEN (tu IS NOT NULL AND trim(tu) NOT IN ('', '{}', '[]')) THEN tu ELSE tl END) ELSE t END AS text0
  FROM h
),
parsed AS (
  SELECT payload_id, result_no, location_id, fetched_at,
    CASE WHEN text0 IS NULL OR starts_with(text0, '{') OR starts_with(text0, '[') THEN NULL
         WHEN regexp_matches(text0, '(?i)\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(text0 AS TIMESTAMPTZ)
         ELSE TRY_CAST(text0 || 'Z' AS TIMESTAMPTZ) END AS "timestamp",
    CASE WHEN starts_with(p, '{') OR starts_with(p, '[') THEN NULL ELSE p END AS param,
    v IS NULL AS no_value,
    CASE WHEN isnan(TRY_CAST(v AS DOUBLE)) OR isinf(TRY_CAST(v AS DOUBLE)) THEN NULL ELSE TRY_CAST(v AS DOUBLE) END AS value
  FROM k
),
annotated AS (
  SELECT *, CASE WHEN param IS NULL OR param = '' THEN 'no_parameter' WHEN no_value THEN 'no_value'
                 WHEN "timestamp" IS NULL THEN 'bad_time' WHEN value IS NULL THEN 'bad_value' END AS reason
  FROM parsed
),
feed_measurements AS (
  SELECT payload_id, result_no, location_id, fetched_at, "timestamp", lower(param) AS parameter, value
  FROM annotated WHERE reason IS NULL
),
located AS (
  SELECT m.payload_id, m.result_no, m.location_id, m."timestamp", d.station_name AS station_id, d.lat, d.lon, m.parameter, m.value
  FROM feed_measurements m JOIN directory d USING (location_id)
)
SELECT * FROM located
