-- Every poll that yields no reading, with the first reason it failed.
WITH d AS (SELECT DISTINCT * FROM poll_responses),
p AS (
  SELECT poll_id, city, max(polled_at) AS polled_at,
    count(*) FILTER (WHERE endpoint = 'air') AS na, count(*) FILTER (WHERE endpoint = 'weather') AS nw,
    max(status_code) FILTER (WHERE endpoint = 'air') AS air_s,
    max(status_code) FILTER (WHERE endpoint = 'weather') AS weather_s,
    max(body) FILTER (WHERE endpoint = 'air') AS air_body
  FROM d GROUP BY poll_id, city),
j AS (SELECT *, CASE WHEN json_valid(air_body) THEN air_body END AS jb FROM p),
r AS (
  SELECT poll_id, city, polled_at,
    CASE WHEN na = 1 THEN air_s END AS air_status, CASE WHEN nw = 1 THEN weather_s END AS weather_status,
    CASE WHEN na = 0 THEN 'missing_air' WHEN nw = 0 THEN 'missing_weather'
         WHEN na > 1 OR nw > 1 THEN 'conflicting' WHEN air_s <> 200 THEN 'air_status'
         WHEN weather_s <> 200 THEN 'weather_status'
         WHEN jb IS NULL OR json_type(jb, '$.list') IS DISTINCT FROM 'ARRAY'
              OR json_array_length(jb, '$.list') = 0 THEN 'empty_list' END AS reason
  FROM j)
SELECT * FROM r WHERE reason IS NOT NULL
