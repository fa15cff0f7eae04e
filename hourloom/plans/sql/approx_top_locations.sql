-- Locations holding at least one percent of all listings, with their counts.
-- DuckDB SQL over the raw tables registered as views under their names.
SELECT location, count(*) AS approx_listings
FROM vehicle_listings
GROUP BY location
HAVING count(*) >= 0.01 * (SELECT count(*) FROM vehicle_listings)
