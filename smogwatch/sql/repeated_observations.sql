-- Observation hours counted by more than one reading of a city.
WITH -- READINGS --
SELECT city, dt, count(*) AS readings,
  count(DISTINCT (temperature, aqi, co, no2, o3, so2, pm2_5, pm10)) AS variants,
  min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM readings_ext WHERE dt IS NOT NULL GROUP BY city, dt HAVING count(*) > 1
