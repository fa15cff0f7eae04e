-- Name stamp against arrival per drop file, with name and arrival ranks.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH b AS (
  SELECT file_name, timezone('UTC', arrived_at) AS arrived_at,
         try_strptime(nullif(regexp_extract(file_name, 'listings_drop[_+]([0-9]{8}_[0-9]{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp_ts
  FROM drop_files
)
SELECT file_name, arrived_at, stamp_ts,
       CAST(floor((epoch_us(arrived_at) - epoch_us(stamp_ts)) / 1000000.0) AS BIGINT) AS lag_seconds,
       row_number() OVER (ORDER BY file_name, arrived_at) AS name_rank,
       row_number() OVER (ORDER BY arrived_at, file_name) AS arrival_rank,
       row_number() OVER (ORDER BY file_name, arrived_at) <> row_number() OVER (ORDER BY arrived_at, file_name) AS out_of_order
FROM b
