-- Distinct non-NULL fact locations, ranked ascending.
-- DuckDB SQL over the raw tables registered as views under their names.
SELECT row_number() OVER (ORDER BY location) AS choice_rank, location
FROM (SELECT DISTINCT location FROM vehicle_listings WHERE location IS NOT NULL) d
