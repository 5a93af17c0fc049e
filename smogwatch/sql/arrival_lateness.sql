-- Per city: lag of broker time behind reading time.
WITH -- READINGS --,
l AS (SELECT city, epoch_us(received_at) / 1e6 - "timestamp" AS lag FROM readings_ext)
SELECT city, count(*) AS readings, count(*) FILTER (WHERE lag > 3600) AS late_1h,
  count(*) FILTER (WHERE lag > 86400) AS late_24h, count(*) FILTER (WHERE lag < 0) AS ahead,
  max(lag) AS max_lag_seconds
FROM l GROUP BY city
