-- Runs of consecutive readings with AQI >= 4 per city, in reading order.
WITH -- READINGS --,
o AS (SELECT city, "timestamp", aqi,
        row_number() OVER (PARTITION BY city
          ORDER BY "timestamp", received_at, "partition", "offset") AS rn
      FROM readings_ext WHERE aqi IS NOT NULL),
h AS (SELECT *, rn - row_number() OVER (PARTITION BY city ORDER BY rn) AS grp
      FROM o WHERE aqi >= 4),
e AS (SELECT city, grp, min(rn) AS first_rn, arg_min("timestamp", rn) AS start_timestamp,
        arg_max("timestamp", rn) AS end_timestamp, count(*) AS readings, max(aqi) AS max_aqi
      FROM h GROUP BY city, grp)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY first_rn) AS INTEGER) AS episode,
  start_timestamp, end_timestamp, readings, max_aqi
FROM e
