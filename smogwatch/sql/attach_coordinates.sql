-- Statistics rows with their city's coordinates, NULL for unknown names.
SELECT s.id, s.city, s."timestamp",
  CASE WHEN NOT isfinite(s.aqi_mean) THEN NULL ELSE s.aqi_mean END AS aqi_mean,
  CASE WHEN NOT isfinite(s.temperature_mean) THEN NULL ELSE s.temperature_mean END AS temperature_mean,
  c.lat, c.lon
FROM air_quality_stats s LEFT JOIN cities c ON c.city = s.city
