-- Weekly listings, exact mean price and mean temperature per location (ISO weeks, Monday start).
-- DuckDB SQL over the raw tables registered as views under their names.
WITH l AS (
  SELECT location, CAST(date_trunc('week', timezone('UTC', listing_ts)) AS DATE) AS week_start, count(*) AS listings,
         CAST(CAST(CAST(sign(sum(price_sek)) AS HUGEINT) * ((2 * abs(CAST(sum(price_sek) * 100000000 AS HUGEINT)) + count(price_sek)) // (2 * NULLIF(count(price_sek), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_price_sek
  FROM vehicle_listings GROUP BY 1, 2
), w AS (
  SELECT location, CAST(date_trunc('week', timezone('UTC', ts_hour)) AS DATE) AS week_start, CAST(CAST(CAST(sign(sum(temperature_2m)) AS HUGEINT) * ((2 * abs(CAST(sum(temperature_2m) * 100000000 AS HUGEINT)) + count(temperature_2m)) // (2 * NULLIF(count(temperature_2m), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_temperature
  FROM weather_hourly GROUP BY 1, 2
)
SELECT l.location, l.week_start, l.listings, l.avg_price_sek, w.avg_temperature
FROM l LEFT JOIN w ON w.location = l.location AND w.week_start = l.week_start
