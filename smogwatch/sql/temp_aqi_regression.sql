-- Least-squares line of AQI on temperature per city.
WITH -- READINGS --,
g AS (SELECT city, regr_count(aqi, temperature) AS n, regr_slope(aqi, temperature) AS s,
             regr_intercept(aqi, temperature) AS i, corr(aqi, temperature) AS r,
             min(temperature) FILTER (WHERE aqi IS NOT NULL) AS tmin,
             max(temperature) FILTER (WHERE aqi IS NOT NULL) AS tmax,
             min(aqi) FILTER (WHERE temperature IS NOT NULL) AS amin,
             max(aqi) FILTER (WHERE temperature IS NOT NULL) AS amax
      FROM readings GROUP BY city)
SELECT city, n, CASE WHEN tmin < tmax THEN s END AS slope,
  CASE WHEN tmin < tmax THEN i END AS intercept,
  CASE WHEN tmin < tmax AND amin < amax THEN r * r END AS r2
FROM g
