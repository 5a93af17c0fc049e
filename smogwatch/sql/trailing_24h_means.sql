-- For every reading, the means over its city's readings in the 24 hours up to it.
WITH -- READINGS --
SELECT a."partition", a."offset", a.city, a."timestamp", count(*) AS trailing_readings,
  avg(b.temperature) AS trailing_temperature, avg(b.aqi) AS trailing_aqi, avg(b.co) AS trailing_co,
  avg(b.no2) AS trailing_no2, avg(b.o3) AS trailing_o3, avg(b.so2) AS trailing_so2,
  avg(b.pm2_5) AS trailing_pm2_5, avg(b.pm10) AS trailing_pm10
FROM readings a JOIN readings b
  ON b.city = a.city AND b."timestamp" > a."timestamp" - 86400 AND b."timestamp" <= a."timestamp"
GROUP BY a."partition", a."offset", a.city, a."timestamp"
