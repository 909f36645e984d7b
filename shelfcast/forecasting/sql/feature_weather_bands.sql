-- uses: feature_table_build
SELECT feature, band, count(*) AS row_count
FROM feature_table_build
UNPIVOT (band FOR feature IN (rain_category, temperature_category, humidity_level))
GROUP BY ALL
