-- Per city and UTC day: distinct hours holding a reading with AQI >= 4, and such readings.
WITH -- READINGS --,
d AS (SELECT *, ("timestamp" - ((("timestamp" % 86400) + 86400) % 86400)) // 86400 AS dn,
             ((("timestamp" % 86400) + 86400) % 86400) // 3600 AS hod FROM readings)
SELECT city, CAST(DATE '1970-01-01' + CAST(dn AS INTEGER) AS DATE) AS day,
  CAST(count(DISTINCT hod) FILTER (WHERE aqi >= 4) AS INTEGER) AS high_hours,
  count(*) FILTER (WHERE aqi >= 4) AS high_readings
FROM d WHERE dn <= 2932896 GROUP BY city, dn
