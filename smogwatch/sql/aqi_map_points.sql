-- One map point per statistics row of a known city.
SELECT s.id, s.city, s."timestamp", c.lat, c.lon,
  CASE WHEN NOT isfinite(s.aqi_mean) THEN NULL ELSE s.aqi_mean END AS aqi_mean
FROM air_quality_stats s JOIN cities c ON c.city = s.city
