-- Per city, Pearson r and pair count for the 28 pairs of distinct measures.
WITH -- READINGS --,
p AS (
  SELECT city, t.x, t.y, CASE WHEN t.xv IS NOT NULL AND t.yv IS NOT NULL THEN t.xv END AS xv,
    CASE WHEN t.xv IS NOT NULL AND t.yv IS NOT NULL THEN t.yv END AS yv
  FROM readings, LATERAL (VALUES
    ('temperature', 'aqi', temperature, CAST(aqi AS DOUBLE)),
    ('temperature', 'co', temperature, co),
    ('temperature', 'no2', temperature, no2),
    ('temperature', 'o3', temperature, o3),
    ('temperature', 'so2', temperature, so2),
    ('temperature', 'pm2_5', temperature, pm2_5),
    ('temperature', 'pm10', temperature, pm10),
    ('aqi', 'co', CAST(aqi AS DOUBLE), co),
    ('aqi', 'no2', CAST(aqi AS DOUBLE), no2),
    ('aqi', 'o3', CAST(aqi AS DOUBLE), o3),
    ('aqi', 'so2', CAST(aqi AS DOUBLE), so2),
    ('aqi', 'pm2_5', CAST(aqi AS DOUBLE), pm2_5),
    ('aqi', 'pm10', CAST(aqi AS DOUBLE), pm10),
    ('co', 'no2', co, no2),
    ('co', 'o3', co, o3),
    ('co', 'so2', co, so2),
    ('co', 'pm2_5', co, pm2_5),
    ('co', 'pm10', co, pm10),
    ('no2', 'o3', no2, o3),
    ('no2', 'so2', no2, so2),
    ('no2', 'pm2_5', no2, pm2_5),
    ('no2', 'pm10', no2, pm10),
    ('o3', 'so2', o3, so2),
    ('o3', 'pm2_5', o3, pm2_5),
    ('o3', 'pm10', o3, pm10),
    ('so2', 'pm2_5', so2, pm2_5),
    ('so2', 'pm10', so2, pm10),
    ('pm2_5', 'pm10', pm2_5, pm10)) t(x, y, xv, yv)
)
SELECT city, x, y, count(xv) AS n,
  CASE WHEN min(xv) < max(xv) AND min(yv) < max(yv) THEN corr(yv, xv) END AS r
FROM p GROUP BY city, x, y
