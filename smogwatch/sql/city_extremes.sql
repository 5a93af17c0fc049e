-- Least and greatest temperature and AQI per city, truncated toward zero.
WITH -- READINGS --
SELECT city, CAST(trunc(min(temperature)) AS DOUBLE) + 0.0 AS temperature_min,
  CAST(trunc(max(temperature)) AS DOUBLE) + 0.0 AS temperature_max,
  min(aqi) AS aqi_min, max(aqi) AS aqi_max
FROM readings GROUP BY city
