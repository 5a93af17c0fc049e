-- Per city and pollutant: sum, mean and count of the stored values.
WITH l AS (
  SELECT city, m.pollutant, CASE WHEN NOT isfinite(m.v) THEN NULL ELSE m.v END AS v
  FROM air_quality_stats,
    LATERAL (VALUES ('co', co_mean), ('no2', no2_mean), ('o3', o3_mean), ('so2', so2_mean),
                    ('pm2_5', pm2_5_mean), ('pm10', pm10_mean)) m(pollutant, v))
SELECT city, pollutant, sum(v) AS total, avg(v) AS mean, count(v) AS n
FROM l GROUP BY city, pollutant
