-- Per city, UTC hour and measure: sum and count of non-NULL values, and all readings.
WITH -- READINGS --,
h AS (SELECT *, "timestamp" - ((("timestamp" % 3600) + 3600) % 3600) AS hs FROM readings),
long AS (
  SELECT city, hs, m.measure, m.v FROM h,
  LATERAL (VALUES ('temperature', temperature), ('aqi', CAST(aqi AS DOUBLE)), ('co', co),
                  ('no2', no2), ('o3', o3), ('so2', so2), ('pm2_5', pm2_5), ('pm10', pm10)) m(measure, v)
),
n AS (SELECT city, hs, count(*) AS readings FROM h GROUP BY city, hs)
SELECT l.city, make_timestamp(l.hs * 1000000) AS hour_start, l.measure,
  sum(l.v) AS total, count(l.v) AS n, any_value(n.readings) AS readings
FROM long l JOIN n ON n.city = l.city AND n.hs = l.hs
GROUP BY l.city, l.hs, l.measure
