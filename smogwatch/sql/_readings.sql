-- Topic records decoded into readings, stated with DuckDB's JSON functions.
src AS (
  SELECT "partition", "offset", "timestamp" AS received_at, value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
  FROM air_messages
),
fixed AS (
  SELECT *, regexp_replace(txt, ':\s*NaN', ': null', 'g') AS j0 FROM src
),
typed AS (
  SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_object
  FROM (SELECT *, CASE WHEN coalesce(json_valid(j0), false) THEN j0 END AS j FROM fixed)
),
decoded AS (
  SELECT "partition", "offset", received_at, value, j,
    CASE WHEN NOT is_object THEN 'unparseable'
         WHEN json_type(j, '$.city') IS DISTINCT FROM 'VARCHAR' THEN 'no_city'
         WHEN json_type(j, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT')
              OR json_type(j, '$.timestamp') IS NULL
              OR try_cast(json_extract_string(j, '$.timestamp') AS BIGINT) IS NULL
           THEN 'no_timestamp'
    END AS reason
  FROM typed
),
readings_ext AS (
  SELECT "partition", "offset", received_at,
    json_extract_string(j, '$.city') AS city,
    CAST(json_extract_string(j, '$.timestamp') AS BIGINT) AS "timestamp",
    CASE WHEN json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.temperature') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(j, '$.air_quality.main.aqi') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(j, '$.air_quality.main.aqi') AS INTEGER) END AS aqi,
    CASE WHEN json_type(j, '$.air_quality.components.co') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.air_quality.components.co') AS DOUBLE) END AS co,
    CASE WHEN json_type(j, '$.air_quality.components.no2') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.air_quality.components.no2') AS DOUBLE) END AS no2,
    CASE WHEN json_type(j, '$.air_quality.components.o3') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.air_quality.components.o3') AS DOUBLE) END AS o3,
    CASE WHEN json_type(j, '$.air_quality.components.so2') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.air_quality.components.so2') AS DOUBLE) END AS so2,
    CASE WHEN json_type(j, '$.air_quality.components.pm2_5') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.air_quality.components.pm2_5') AS DOUBLE) END AS pm2_5,
    CASE WHEN json_type(j, '$.air_quality.components.pm10') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.air_quality.components.pm10') AS DOUBLE) END AS pm10,
    CASE WHEN json_type(j, '$.air_quality.dt') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(j, '$.air_quality.dt') AS BIGINT) END AS dt
  FROM decoded WHERE reason IS NULL
),
readings AS (
  SELECT "partition", "offset", city, "timestamp", temperature, aqi, co, no2, o3, so2, pm2_5, pm10
  FROM readings_ext
)
