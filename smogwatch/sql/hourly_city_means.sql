-- Per city and UTC hour: reading count and mean of each measure.
WITH -- READINGS --,
h AS (SELECT *, "timestamp" - ((("timestamp" % 3600) + 3600) % 3600) AS hs FROM readings)
SELECT city, make_timestamp(hs * 1000000) AS hour_start, count(*) AS readings,
  avg(temperature) AS avg_temperature, avg(aqi) AS avg_aqi, avg(co) AS avg_co,
  avg(no2) AS avg_no2, avg(o3) AS avg_o3, avg(so2) AS avg_so2, avg(pm2_5) AS avg_pm2_5,
  avg(pm10) AS avg_pm10
FROM h GROUP BY city, hs
