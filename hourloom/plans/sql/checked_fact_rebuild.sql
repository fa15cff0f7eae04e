-- The fact a passing checked rebuild publishes.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH hourly AS (
SELECT location,
       date_trunc('hour', timezone('UTC', listing_ts)) AS ts_hour,
       count(*) AS listings_cnt,
       CAST(CAST(CAST(sign(sum(price_sek)) AS HUGEINT) * ((2 * abs(CAST(sum(price_sek) * 100000000 AS HUGEINT)) + count(price_sek)) // (2 * NULLIF(count(price_sek), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_price_sek
FROM vehicle_listings
GROUP BY 1, 2
)
SELECT h.location, h.ts_hour, h.listings_cnt, h.avg_price_sek,
       w.temperature_2m, w.precipitation, w.wind_speed_10m, w.weather_code
FROM hourly h
LEFT JOIN weather_hourly w
  ON w.location = h.location AND timezone('UTC', w.ts_hour) = h.ts_hour
