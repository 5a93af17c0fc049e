-- Descriptive statistics per city over all readings.
WITH -- READINGS --,
g AS (
  SELECT city, count(*) AS readings, avg(temperature) AS temperature_mean,
    CAST(trunc(min(temperature)) AS DOUBLE) + 0.0 AS temperature_min,
    CAST(trunc(max(temperature)) AS DOUBLE) + 0.0 AS temperature_max,
    avg(aqi) AS aqi_mean, min(aqi) AS aqi_min, max(aqi) AS aqi_max,
    avg(co) AS co_mean, avg(no2) AS no2_mean, avg(o3) AS o3_mean, avg(so2) AS so2_mean,
    avg(pm2_5) AS pm2_5_mean, avg(pm10) AS pm10_mean,
    corr(aqi, temperature) AS r,
    CAST(count(*) FILTER (WHERE aqi >= 4) AS INTEGER) AS high_aqi_hours
  FROM readings GROUP BY city
)
SELECT city, readings, temperature_mean, temperature_min, temperature_max, aqi_mean, aqi_min,
  aqi_max, co_mean, no2_mean, o3_mean, so2_mean, pm2_5_mean, pm10_mean,
  CASE greatest(co_mean, no2_mean, o3_mean, so2_mean, pm2_5_mean, pm10_mean)
    WHEN co_mean THEN 'co' WHEN no2_mean THEN 'no2' WHEN o3_mean THEN 'o3'
    WHEN so2_mean THEN 'so2' WHEN pm2_5_mean THEN 'pm2_5' WHEN pm10_mean THEN 'pm10' END
    AS main_pollutant,
  CASE WHEN isnan(r) THEN NULL ELSE r END AS temp_aqi_correlation, high_aqi_hours
FROM g
