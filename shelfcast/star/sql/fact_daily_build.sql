-- uses: standing_reports
SELECT store_id, product_id, dt, sale_amount, stock_hour6_22_cnt, total_stockout_hours,
       stockout_flag, discount, holiday_flag, activity_flag,
       precpt, avg_temperature, avg_humidity, avg_wind_level
FROM standing_reports
