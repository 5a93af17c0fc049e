-- Mean of each measure per city.
WITH -- READINGS --
SELECT city, avg(temperature) AS temperature_mean, avg(aqi) AS aqi_mean, avg(co) AS co_mean,
  avg(no2) AS no2_mean, avg(o3) AS o3_mean, avg(so2) AS so2_mean, avg(pm2_5) AS pm2_5_mean,
  avg(pm10) AS pm10_mean
FROM readings GROUP BY city
