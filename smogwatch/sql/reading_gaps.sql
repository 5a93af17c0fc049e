-- Silences longer than an hour between consecutive distinct reading times of a city.
WITH -- READINGS --,
t AS (SELECT DISTINCT city, "timestamp" FROM readings),
p AS (SELECT city, "timestamp" AS gap_start,
        lead("timestamp") OVER (PARTITION BY city ORDER BY "timestamp") AS gap_end FROM t)
SELECT city, gap_start, gap_end, gap_end - gap_start AS gap_seconds
FROM p WHERE gap_end IS NOT NULL AND gap_end - gap_start > 3600
