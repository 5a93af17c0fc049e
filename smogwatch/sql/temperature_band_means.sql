-- Means per city and 5-degree temperature band.
WITH -- READINGS --
SELECT city, CAST(floor(temperature / 5) * 5 AS INTEGER) AS band_low, count(*) AS readings,
  avg(aqi) AS aqi_mean, avg(co) AS co_mean, avg(no2) AS no2_mean, avg(o3) AS o3_mean,
  avg(so2) AS so2_mean, avg(pm2_5) AS pm2_5_mean, avg(pm10) AS pm10_mean
FROM readings WHERE temperature IS NOT NULL GROUP BY city, floor(temperature / 5)
