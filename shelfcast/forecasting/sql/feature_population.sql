-- uses: feature_table_build
SELECT count(*) AS row_count,
       count(DISTINCT (store_id, product_id)) AS pairs,
       min(dt) AS min_dt,
       max(dt) AS max_dt,
       count(*) FILTER (is_weekend) AS weekend_rows,
       count(lag_1_sales) AS filled_lag_1_sales,
       count(lag_3_sales) AS filled_lag_3_sales,
       count(lag_7_sales) AS filled_lag_7_sales,
       count(rolling_3_mean) AS filled_rolling_3_mean,
       count(rolling_7_mean) AS filled_rolling_7_mean,
       count(rolling_7_std) AS filled_rolling_7_std,
       count(lag_1_stockout) AS filled_lag_1_stockout,
       count(target_next_day_sales) AS filled_target_next_day_sales
FROM feature_table_build
