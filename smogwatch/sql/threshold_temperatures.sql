-- Mean window temperature over the windows whose average reaches each limit.
WITH -- READINGS --,
x AS (
  SELECT r.*, (r."timestamp" - ((r."timestamp" % 3600) + 3600) % 3600) - 3600 * g.i AS ws
  FROM readings r, range(24) g(i)
),
w AS (
  SELECT city, ws, avg(temperature) AS t, avg(aqi) AS aqi, avg(co) AS co, avg(no2) AS no2,
         avg(o3) AS o3, avg(so2) AS so2, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10
  FROM x GROUP BY city, ws
)
SELECT city,
  avg(CASE WHEN aqi >= 100 THEN t END) AS moderate_aqi_temp_threshold,
  avg(CASE WHEN so2 >= 80 THEN t END) AS high_so2_temp_threshold,
  avg(CASE WHEN no2 >= 70 THEN t END) AS high_no2_temp_threshold,
  avg(CASE WHEN pm10 >= 50 THEN t END) AS high_pm10_temp_threshold,
  avg(CASE WHEN pm2_5 >= 25 THEN t END) AS high_pm2_5_temp_threshold,
  avg(CASE WHEN o3 >= 100 THEN t END) AS high_o3_temp_threshold,
  avg(CASE WHEN co >= 9400 THEN t END) AS high_co_temp_threshold
FROM w GROUP BY city
