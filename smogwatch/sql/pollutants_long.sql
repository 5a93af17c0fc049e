-- Six rows per statistics row, one per pollutant.
SELECT id, city, "timestamp", m.pollutant, CASE WHEN NOT isfinite(m.v) THEN NULL ELSE m.v END AS value
FROM air_quality_stats,
  LATERAL (VALUES ('co', co_mean), ('no2', no2_mean), ('o3', o3_mean), ('so2', so2_mean),
                  ('pm2_5', pm2_5_mean), ('pm10', pm10_mean)) m(pollutant, v)
