-- Per city: age of the upstream observation when the reading was taken.
WITH -- READINGS --,
s AS (SELECT city, "timestamp" - dt AS st FROM readings_ext WHERE dt IS NOT NULL)
SELECT city, count(*) AS readings, avg(st) AS mean_staleness_seconds,
  max(st) AS max_staleness_seconds, count(*) FILTER (WHERE st > 3600) AS stale_over_1h,
  count(*) FILTER (WHERE st < 0) AS future_dt
FROM s GROUP BY city
