-- Per make and model year: count, mean price, extremes, lower median, mean mileage.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH s AS (
  SELECT make, vehicle_year, count(*) AS listings,
         CAST(CAST(CAST(sign(sum(price_sek)) AS HUGEINT) * ((2 * abs(CAST(sum(price_sek) * 100000000 AS HUGEINT)) + count(price_sek)) // (2 * NULLIF(count(price_sek), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_price_sek,
         min(price_sek) AS min_price_sek, max(price_sek) AS max_price_sek,
         CAST(CAST(CAST(sign(sum(mileage_km)) AS HUGEINT) * ((2 * abs(CAST(sum(mileage_km) * 100000000 AS HUGEINT)) + count(mileage_km)) // (2 * NULLIF(count(mileage_km), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_mileage_km
  FROM vehicle_listings GROUP BY 1, 2
), r AS (
  SELECT make, vehicle_year, price_sek,
         row_number() OVER (PARTITION BY make, vehicle_year ORDER BY price_sek) AS pos,
         count(*) OVER (PARTITION BY make, vehicle_year) AS n
  FROM vehicle_listings
)
SELECT s.make, s.vehicle_year, s.listings, s.avg_price_sek, s.min_price_sek, s.max_price_sek,
       r.price_sek AS median_price_sek, s.avg_mileage_km
FROM s JOIN r ON r.make = s.make AND r.vehicle_year = s.vehicle_year AND r.pos = CAST(ceil(r.n / 2.0) AS BIGINT)
