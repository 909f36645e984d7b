-- uses: fact_daily_build
SELECT nullif(round(corr(sale_amount, precpt), 4), 'NaN') AS sales_precipitation_corr,
       nullif(round(corr(sale_amount, avg_temperature), 4), 'NaN') AS sales_temperature_corr,
       nullif(round(corr(sale_amount, avg_humidity), 4), 'NaN') AS sales_humidity_corr,
       nullif(round(corr(sale_amount, avg_wind_level), 4), 'NaN') AS sales_wind_corr
FROM fact_daily_build
