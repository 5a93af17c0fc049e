-- Pearson r across each city's windows; NULL for fewer than two pairs or a constant side.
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
  CASE WHEN isnan(corr(aqi, t)) THEN NULL ELSE corr(aqi, t) END AS temp_aqi_corr,
  CASE WHEN isnan(corr(co, t)) THEN NULL ELSE corr(co, t) END AS temp_co_corr,
  CASE WHEN isnan(corr(no2, t)) THEN NULL ELSE corr(no2, t) END AS temp_no2_corr,
  CASE WHEN isnan(corr(o3, t)) THEN NULL ELSE corr(o3, t) END AS temp_o3_corr,
  CASE WHEN isnan(corr(so2, t)) THEN NULL ELSE corr(so2, t) END AS temp_so2_corr,
  CASE WHEN isnan(corr(pm2_5, t)) THEN NULL ELSE corr(pm2_5, t) END AS temp_pm2_5_corr,
  CASE WHEN isnan(corr(pm10, t)) THEN NULL ELSE corr(pm10, t) END AS temp_pm10_corr
FROM w GROUP BY city
