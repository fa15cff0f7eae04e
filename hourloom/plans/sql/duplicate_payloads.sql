-- fetch_ids recorded more than once, and whether all copies are identical.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH c AS (
  SELECT fetch_id, count(*) AS copies FROM weather_payloads GROUP BY fetch_id HAVING count(*) > 1
), d AS (
  SELECT fetch_id, count(*) AS variants FROM (SELECT DISTINCT * FROM weather_payloads) x GROUP BY fetch_id
)
SELECT c.fetch_id, c.copies, d.variants = 1 AS identical
FROM c JOIN d USING (fetch_id)
