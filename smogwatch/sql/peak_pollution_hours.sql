-- The UTC hour of day with the highest mean of each pollutant per city.
WITH -- READINGS --,
l AS (SELECT city, CAST(((("timestamp" % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hour,
             m.pollutant, m.v FROM readings,
      LATERAL (VALUES ('co', co), ('no2', no2), ('o3', o3), ('so2', so2), ('pm2_5', pm2_5),
                      ('pm10', pm10)) m(pollutant, v) WHERE m.v IS NOT NULL),
h AS (SELECT city, pollutant, hour, avg(v) AS mean, count(*) AS n FROM l
      GROUP BY city, pollutant, hour)
SELECT city, pollutant, hour AS peak_hour, mean AS peak_mean, n AS "values" FROM h
QUALIFY row_number() OVER (PARTITION BY city, pollutant ORDER BY round(mean, 9) DESC, hour) = 1
