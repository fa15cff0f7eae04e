-- Daily listings and prices per location beside the day's mean temperature.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH d AS (
  SELECT location, CAST(timezone('UTC', listing_ts) AS DATE) AS day, count(*) AS listings,
         count(DISTINCT date_trunc('hour', timezone('UTC', listing_ts))) AS hours_listed,
         CAST(CAST(CAST(sign(sum(price_sek)) AS HUGEINT) * ((2 * abs(CAST(sum(price_sek) * 100000000 AS HUGEINT)) + count(price_sek)) // (2 * NULLIF(count(price_sek), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_price_sek,
         min(price_sek) AS min_price_sek, max(price_sek) AS max_price_sek
  FROM vehicle_listings GROUP BY 1, 2
), w AS (
  SELECT location, CAST(timezone('UTC', ts_hour) AS DATE) AS day, CAST(CAST(CAST(sign(sum(temperature_2m)) AS HUGEINT) * ((2 * abs(CAST(sum(temperature_2m) * 100000000 AS HUGEINT)) + count(temperature_2m)) // (2 * NULLIF(count(temperature_2m), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_temperature
  FROM weather_hourly GROUP BY 1, 2
)
SELECT d.location, d.day, d.listings, d.hours_listed, d.avg_price_sek, d.min_price_sek, d.max_price_sek, w.avg_temperature
FROM d LEFT JOIN w ON w.location = d.location AND w.day = d.day
