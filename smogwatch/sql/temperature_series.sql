-- One temperature line per city, numbered in time order.
SELECT id, city, "timestamp",
  CASE WHEN NOT isfinite(temperature_mean) THEN NULL ELSE temperature_mean END AS temperature_mean,
  row_number() OVER (PARTITION BY city ORDER BY "timestamp", id) AS seq
FROM air_quality_stats
