-- uses: fact_daily_build
SELECT 'precpt' AS column_name, count(*) AS total_rows, min(precpt) AS min_value,
       max(precpt) AS max_value, count(*) FILTER (precpt < 0) AS invalid_rows
FROM fact_daily_build
UNION ALL
SELECT 'avg_temperature', count(*), min(avg_temperature), max(avg_temperature), 0
FROM fact_daily_build
UNION ALL
SELECT 'avg_humidity', count(*), min(avg_humidity), max(avg_humidity),
       count(*) FILTER (avg_humidity < 0 OR avg_humidity > 100)
FROM fact_daily_build
UNION ALL
SELECT 'avg_wind_level', count(*), min(avg_wind_level), max(avg_wind_level),
       count(*) FILTER (avg_wind_level < 0)
FROM fact_daily_build
