-- Staged listings: UTC hour instead of timestamp, no audit columns.
-- DuckDB SQL over the raw tables registered as views under their names.
SELECT listing_id, date_trunc('hour', timezone('UTC', listing_ts)) AS ts_hour, location, make, model, vehicle_year,
       CAST(price_sek AS DECIMAL(18,4)) AS price_sek, CAST(mileage_km AS DECIMAL(18,4)) AS mileage_km
FROM vehicle_listings
