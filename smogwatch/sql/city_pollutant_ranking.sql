-- Cities ranked by mean level of each pollutant.
WITH -- READINGS --,
l AS (SELECT city, m.pollutant, m.v FROM readings,
      LATERAL (VALUES ('co', co), ('no2', no2), ('o3', o3), ('so2', so2), ('pm2_5', pm2_5),
                      ('pm10', pm10)) m(pollutant, v) WHERE m.v IS NOT NULL),
a AS (SELECT pollutant, city, avg(v) AS mean_value FROM l GROUP BY pollutant, city)
SELECT pollutant, city, mean_value,
  CAST(rank() OVER (PARTITION BY pollutant ORDER BY round(mean_value, 9) DESC) AS INTEGER) AS rank
FROM a
