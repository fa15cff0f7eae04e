-- Per UTC load date: listings, late ones (over a day), max lag hours, late share.
-- DuckDB SQL over the raw tables registered as views under their names.
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date,
       count(*) AS listings,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(listing_ts) > 86400000000) AS late_listings,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(listing_ts)) / 3600000000.0) AS BIGINT) AS max_lag_hours,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(listing_ts) > 86400000000) AS DOUBLE) / count(*) AS late_share
FROM vehicle_listings
GROUP BY 1
