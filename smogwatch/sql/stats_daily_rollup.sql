-- Daily summary of the statistics history per city by UTC insert date.
WITH s AS (
  SELECT city, CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS dn, high_aqi_hours,
    CASE WHEN NOT isfinite(aqi_mean) THEN NULL ELSE aqi_mean END AS aqi_mean,
    CASE WHEN NOT isfinite(temperature_mean) THEN NULL ELSE temperature_mean END AS temperature_mean,
    CASE WHEN NOT isfinite(co_mean) THEN NULL ELSE co_mean END AS co_mean,
    CASE WHEN NOT isfinite(no2_mean) THEN NULL ELSE no2_mean END AS no2_mean,
    CASE WHEN NOT isfinite(o3_mean) THEN NULL ELSE o3_mean END AS o3_mean,
    CASE WHEN NOT isfinite(so2_mean) THEN NULL ELSE so2_mean END AS so2_mean,
    CASE WHEN NOT isfinite(pm2_5_mean) THEN NULL ELSE pm2_5_mean END AS pm2_5_mean,
    CASE WHEN NOT isfinite(pm10_mean) THEN NULL ELSE pm10_mean END AS pm10_mean
  FROM air_quality_stats)
SELECT city, CAST(DATE '1970-01-01' + dn AS DATE) AS day, count(*) AS rows,
  avg(aqi_mean) AS aqi_mean, avg(temperature_mean) AS temperature_mean, avg(co_mean) AS co_mean,
  avg(no2_mean) AS no2_mean, avg(o3_mean) AS o3_mean, avg(so2_mean) AS so2_mean,
  avg(pm2_5_mean) AS pm2_5_mean, avg(pm10_mean) AS pm10_mean,
  CAST(sum(high_aqi_hours) AS BIGINT) AS high_aqi_rows
FROM s GROUP BY city, dn
