-- Readings per city whose AQI is at least 4.
WITH -- READINGS --
SELECT city, CAST(count(*) FILTER (WHERE aqi >= 4) AS INTEGER) AS high_aqi_hours
FROM readings GROUP BY city
