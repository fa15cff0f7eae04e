-- Listing count, mean price and mean mileage per make and UTC hour.
-- DuckDB SQL over the raw tables registered as views under their names.
SELECT make,
       date_trunc('hour', timezone('UTC', listing_ts)) AS ts_hour,
       count(*) AS listings_cnt,
       CAST(CAST(CAST(sign(sum(price_sek)) AS HUGEINT) * ((2 * abs(CAST(sum(price_sek) * 100000000 AS HUGEINT)) + count(price_sek)) // (2 * NULLIF(count(price_sek), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_price_sek,
       CAST(CAST(CAST(sign(sum(mileage_km)) AS HUGEINT) * ((2 * abs(CAST(sum(mileage_km) * 100000000 AS HUGEINT)) + count(mileage_km)) // (2 * NULLIF(count(mileage_km), 0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_mileage_km
FROM vehicle_listings
GROUP BY 1, 2
