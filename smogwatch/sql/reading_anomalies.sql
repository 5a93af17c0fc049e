-- Readings at least four sample deviations from their city's mean of a measure.
WITH -- READINGS --,
l AS (SELECT "partition", "offset", city, "timestamp", m.measure, m.value FROM readings,
      LATERAL (VALUES ('temperature', temperature), ('aqi', CAST(aqi AS DOUBLE)), ('co', co),
                      ('no2', no2), ('o3', o3), ('so2', so2), ('pm2_5', pm2_5),
                      ('pm10', pm10)) m(measure, value) WHERE m.value IS NOT NULL),
s AS (SELECT city, measure, avg(value) AS mu, stddev_samp(value) AS sd, count(*) AS n
      FROM l GROUP BY city, measure)
SELECT l."partition", l."offset", l.city, l."timestamp", l.measure, l.value,
  (l.value - s.mu) / s.sd AS z
FROM l JOIN s ON s.city = l.city AND s.measure = l.measure
WHERE s.n >= 2 AND s.sd > 0 AND abs((l.value - s.mu) / s.sd) >= 4
