-- uses: fact_daily_build
SELECT *,
       isodow(dt)::INT AS day_of_week,
       week(dt)::INT AS week_of_year,
       month(dt)::INT AS month,
       isodow(dt) IN (6, 7) AS is_weekend,
       lag(sale_amount, 1) OVER series AS lag_1_sales,
       lag(sale_amount, 3) OVER series AS lag_3_sales,
       lag(sale_amount, 7) OVER series AS lag_7_sales,
       sum(sale_amount) OVER last_three / count(*) OVER last_three AS rolling_3_mean,
       sum(sale_amount) OVER last_seven / count(*) OVER last_seven AS rolling_7_mean,
       stddev_pop(sale_amount) OVER last_seven AS rolling_7_std,
       lag(stockout_flag) OVER series AS lag_1_stockout,
       (sum(total_stockout_hours) OVER last_seven)::INT AS rolling_7_stockout_hours,
       (sum(stockout_flag::INT) OVER last_seven)::INT AS rolling_7_stockout_days,
       CASE WHEN precpt = 0 THEN 'No Rain' WHEN precpt <= 2 THEN 'Light Rain'
            WHEN precpt <= 5 THEN 'Moderate Rain' ELSE 'Heavy Rain' END AS rain_category,
       CASE WHEN avg_temperature < 18 THEN 'Cool' WHEN avg_temperature < 23 THEN 'Moderate'
            WHEN avg_temperature < 27 THEN 'Warm' ELSE 'Hot' END AS temperature_category,
       CASE WHEN avg_humidity < 50 THEN 'Low' WHEN avg_humidity < 70 THEN 'Medium'
            ELSE 'High' END AS humidity_level,
       lead(sale_amount) OVER series AS target_next_day_sales
FROM fact_daily_build
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY dt),
       last_three AS (PARTITION BY store_id, product_id ORDER BY dt ROWS 2 PRECEDING),
       last_seven AS (PARTITION BY store_id, product_id ORDER BY dt ROWS 6 PRECEDING)
