-- Staged weather: key and measures, no audit column.
-- DuckDB SQL over the raw tables registered as views under their names.
SELECT location, timezone('UTC', ts_hour) AS ts_hour,
       CAST(temperature_2m AS DECIMAL(18,4)) AS temperature_2m, CAST(precipitation AS DECIMAL(18,4)) AS precipitation,
       CAST(wind_speed_10m AS DECIMAL(18,4)) AS wind_speed_10m, CAST(weather_code AS INTEGER) AS weather_code
FROM weather_hourly
