-- Per make: least-squares base price and yearly slope of price on age.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH a AS (
  SELECT make, CAST(greatest(0, 2026 - vehicle_year) AS DOUBLE) AS age, CAST(price_sek AS DOUBLE) AS price FROM vehicle_listings
)
SELECT make, count(*) AS n, regr_intercept(price, age) AS base_price, regr_slope(price, age) AS slope_per_year, regr_r2(price, age) AS r2
FROM a GROUP BY make HAVING min(age) < max(age)
