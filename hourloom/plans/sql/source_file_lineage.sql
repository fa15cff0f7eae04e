-- Per source file: rows owned, load and listing time ranges.
-- DuckDB SQL over the raw tables registered as views under their names.
SELECT source_file, count(*) AS listings,
       timezone('UTC', min(ingested_at)) AS first_loaded, timezone('UTC', max(ingested_at)) AS last_loaded,
       timezone('UTC', min(listing_ts)) AS min_listing_ts, timezone('UTC', max(listing_ts)) AS max_listing_ts
FROM vehicle_listings
GROUP BY source_file
