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
)
SELECT * FROM directory
