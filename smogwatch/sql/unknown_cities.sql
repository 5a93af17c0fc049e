-- Reading cities that equal no configured city.
WITH -- READINGS --
SELECT city, count(*) AS readings, min("timestamp") AS first_timestamp,
  max("timestamp") AS last_timestamp
FROM readings WHERE city NOT IN (SELECT city FROM cities) GROUP BY city
