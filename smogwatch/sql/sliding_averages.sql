-- 24-hour windows sliding by one hour: each reading lies in the 24 windows starting at the
-- whole hours s with t - 86400 < s <= t.
WITH -- READINGS --,
x AS (
  SELECT r.*, (r."timestamp" - ((r."timestamp" % 3600) + 3600) % 3600) - 3600 * g.i AS ws
  FROM readings r, range(24) g(i)
)
SELECT city, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 86400) * 1000000) AS window_end,
       avg(temperature) AS avg_temperature, avg(aqi) AS avg_aqi, avg(co) AS avg_co,
       avg(no2) AS avg_no2, avg(o3) AS avg_o3, avg(so2) AS avg_so2, avg(pm2_5) AS avg_pm2_5,
       avg(pm10) AS avg_pm10
FROM x GROUP BY city, ws
