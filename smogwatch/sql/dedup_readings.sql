-- One reading per group of copies, the earliest to arrive, with the group size.
WITH -- READINGS --
SELECT "partition", "offset", city, "timestamp", temperature, aqi, co, no2, o3, so2, pm2_5, pm10,
  count(*) OVER g AS copies
FROM readings_ext
WINDOW g AS (PARTITION BY city, "timestamp", temperature, aqi, co, no2, o3, so2, pm2_5, pm10)
QUALIFY row_number() OVER (PARTITION BY city, "timestamp", temperature, aqi, co, no2, o3, so2,
  pm2_5, pm10 ORDER BY received_at, "partition", "offset") = 1
