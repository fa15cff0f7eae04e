-- Maximal runs of missing hours per location between its first and last hour.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH h AS (
  SELECT DISTINCT location, date_trunc('hour', timezone('UTC', ts_hour)) AS ts_hour FROM weather_hourly
), l AS (
  SELECT location, ts_hour, lag(ts_hour) OVER (PARTITION BY location ORDER BY ts_hour) AS prev FROM h
)
SELECT location, prev + INTERVAL 1 HOUR AS gap_start, ts_hour - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(ts_hour) - epoch(prev)) / 3600 AS BIGINT) - 1 AS missing_hours
FROM l
WHERE prev IS NOT NULL AND epoch(ts_hour) - epoch(prev) > 3600
