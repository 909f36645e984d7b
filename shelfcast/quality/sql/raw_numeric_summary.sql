WITH names AS (
    SELECT ['sale_amount', 'discount', 'holiday_flag', 'activity_flag',
            'precpt', 'avg_temperature', 'avg_humidity', 'avg_wind_level'] AS names
),
cells AS (
    SELECT unnest((SELECT names FROM names)) AS column_name,
           unnest([sale_amount, discount, holiday_flag, activity_flag,
                   precpt, avg_temperature, avg_humidity, avg_wind_level])::DOUBLE AS cell
    FROM raw_retail_data
)
SELECT column_name,
       count(cell) AS value_count,
       avg(cell) AS mean_value,
       stddev_samp(cell) AS std_value,
       min(cell) AS min_value,
       quantile_cont(cell, 0.25) AS p25,
       quantile_cont(cell, 0.5) AS p50,
       quantile_cont(cell, 0.75) AS p75,
       max(cell) AS max_value
FROM (SELECT unnest(names) AS column_name FROM names)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
