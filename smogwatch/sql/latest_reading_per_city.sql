-- The latest reading of each city.
WITH -- READINGS --
SELECT "partition", "offset", city, "timestamp", temperature, aqi, co, no2, o3, so2, pm2_5, pm10
FROM readings_ext
QUALIFY row_number() OVER (PARTITION BY city
  ORDER BY "timestamp" DESC, received_at DESC, "partition" DESC, "offset" DESC) = 1
