-- Per fact location with hours lacking weather: those hours, their listings, all hours.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH hourly AS (
SELECT location,
       date_trunc('hour', timezone('UTC', listing_ts)) AS ts_hour,
       count(*) AS listings_cnt,
       CAST(CAST(CAST(sign(sum(price_sek)) AS HUGEINT) * ((2 * abs(CAST(sum(price_sek) * 100000000 AS HUGEINT)) + count(price_sek)) // (2 * NULLIF(count(price_sek), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_price_sek
FROM vehicle_listings
GROUP BY 1, 2
), f AS (
  SELECT h.*, EXISTS (SELECT 1 FROM weather_hourly w WHERE w.location = h.location AND timezone('UTC', w.ts_hour) = h.ts_hour) AS has_weather
  FROM hourly h
)
SELECT location,
       count(*) FILTER (WHERE NOT has_weather) AS hours_without,
       CAST(coalesce(sum(listings_cnt) FILTER (WHERE NOT has_weather), 0) AS BIGINT) AS listings_without,
       count(*) AS hours_total
FROM f
GROUP BY location
HAVING count(*) FILTER (WHERE NOT has_weather) > 0
