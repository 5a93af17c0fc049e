-- Windows whose average of a measure reaches that measure's limit.
WITH -- READINGS --,
x AS (
  SELECT r.*, (r."timestamp" - ((r."timestamp" % 3600) + 3600) % 3600) - 3600 * g.i AS ws
  FROM readings r, range(24) g(i)
),
w AS (
  SELECT city, ws, avg(aqi) AS aqi, avg(co) AS co, avg(no2) AS no2, avg(o3) AS o3,
         avg(so2) AS so2, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10
  FROM x GROUP BY city, ws
)
SELECT city, make_timestamp(ws * 1000000) AS window_start,
  make_timestamp((ws + 86400) * 1000000) AS window_end, m.measure, m.average, m.limit_value
FROM w, LATERAL (VALUES ('aqi', aqi, 100.0), ('so2', so2, 80.0), ('no2', no2, 70.0),
                        ('pm10', pm10, 50.0), ('pm2_5', pm2_5, 25.0), ('o3', o3, 100.0),
                        ('co', co, 9400.0)) m(measure, average, limit_value)
WHERE m.average >= m.limit_value
