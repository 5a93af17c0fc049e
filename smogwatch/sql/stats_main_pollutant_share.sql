-- How often each stored main pollutant occurs per city.
WITH c AS (SELECT city, main_pollutant, count(*) AS rows FROM air_quality_stats
           GROUP BY city, main_pollutant)
SELECT city, main_pollutant, rows, rows / sum(rows) OVER (PARTITION BY city) AS share FROM c
