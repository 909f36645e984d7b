-- uses: list_sums
SELECT coalesce(len(hours_sale), -1)::INT AS sales_length,
       coalesce(len(hours_stock_status), -1)::INT AS status_length,
       count(*) AS row_count,
       count(*) FILTER (len([s FOR s IN hours_stock_status IF s NOT IN (0, 1)]) > 0)
           AS invalid_status_rows,
       count(*) FILTER (stock_hour6_22_cnt = calculated_count) AS count_matches,
       count(*) FILTER (stock_hour6_22_cnt <> calculated_count) AS count_mismatches,
       count(*) FILTER (sale_amount = hourly_sum) AS sales_matches,
       max(abs(sale_amount - hourly_sum)) AS max_difference,
       avg(abs(sale_amount - hourly_sum)) AS mean_difference,
       count(*) FILTER (stockout_hours > 0) AS stockout_rows,
       max(stockout_hours)::INT AS max_stockout_hours,
       avg(stockout_hours) AS mean_stockout_hours
FROM list_sums
GROUP BY ALL
