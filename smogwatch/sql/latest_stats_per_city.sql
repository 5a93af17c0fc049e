-- The newest statistics row of each city.
SELECT id, city, "timestamp",
  CASE WHEN NOT isfinite(aqi_mean) THEN NULL ELSE aqi_mean END AS aqi_mean,
  CASE WHEN NOT isfinite(temperature_mean) THEN NULL ELSE temperature_mean END AS temperature_mean,
  CASE WHEN NOT isfinite(co_mean) THEN NULL ELSE co_mean END AS co_mean,
  CASE WHEN NOT isfinite(no2_mean) THEN NULL ELSE no2_mean END AS no2_mean,
  CASE WHEN NOT isfinite(o3_mean) THEN NULL ELSE o3_mean END AS o3_mean,
  CASE WHEN NOT isfinite(so2_mean) THEN NULL ELSE so2_mean END AS so2_mean,
  CASE WHEN NOT isfinite(pm2_5_mean) THEN NULL ELSE pm2_5_mean END AS pm2_5_mean,
  CASE WHEN NOT isfinite(pm10_mean) THEN NULL ELSE pm10_mean END AS pm10_mean
FROM air_quality_stats
QUALIFY row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, id DESC) = 1
