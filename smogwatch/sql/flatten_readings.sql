-- Every decodable topic record as one typed reading.
WITH -- READINGS --
SELECT * FROM readings
