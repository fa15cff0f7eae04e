-- Listing location texts that match exactly one known place only after trimming and case folding.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH t AS (
  SELECT location, count(*) AS listings FROM vehicle_listings GROUP BY location
), k AS (
  SELECT lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS key, min(location) AS canonical, count(*) AS m
  FROM locations GROUP BY 1
)
SELECT t.location AS variant, k.canonical, t.listings
FROM t JOIN k ON lower(regexp_replace(t.location, '^\s+|\s+$', '', 'g')) = k.key
WHERE k.m = 1 AND t.location NOT IN (SELECT location FROM locations)
