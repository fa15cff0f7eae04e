-- Per location: stored hours and hours lacking each measure.
-- DuckDB SQL over the raw tables registered as views under their names.
SELECT location, count(*) AS hours,
       count(*) FILTER (WHERE temperature_2m IS NULL) AS null_temperature,
       count(*) FILTER (WHERE precipitation IS NULL) AS null_precipitation,
       count(*) FILTER (WHERE wind_speed_10m IS NULL) AS null_wind,
       count(*) FILTER (WHERE weather_code IS NULL) AS null_code,
       count(*) FILTER (WHERE temperature_2m IS NULL AND precipitation IS NULL AND wind_speed_10m IS NULL AND weather_code IS NULL) AS all_null
FROM weather_hourly
GROUP BY location
