SELECT c.file_name, c.run_id, c.consumed_at, c.rows_submitted,
       (SELECT count(*) FROM vehicle_listings l
        WHERE l.source_file = c.file_name AND l.ingested_at = c.consumed_at) AS rows_owned
FROM consumed_files c
