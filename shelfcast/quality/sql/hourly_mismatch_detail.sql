-- uses: hourly_mismatch_rows
SELECT record_id, store_id, product_id, dt,
       hour::INT AS hour_of_day,
       hours_sale[hour + 1] AS sales,
       hours_stock_status[hour + 1] AS stock_status,
       CASE WHEN hour > 23 THEN 'surplus_entry'
            WHEN stock_status IS NULL THEN 'missing_status'
            WHEN stock_status NOT IN (0, 1) THEN 'unknown_status'
            WHEN isfinite(sales) IS NOT TRUE THEN 'missing_sales'
            WHEN hour NOT BETWEEN 6 AND 21 THEN NULL
            WHEN calculated_count > stock_hour6_22_cnt AND stock_status = 1 THEN 'uncounted_stockout'
            WHEN calculated_count < stock_hour6_22_cnt AND stock_status = 0 THEN 'unlisted_stockout'
       END AS finding
FROM (
    SELECT *, unnest(range(greatest(len(hours_sale), len(hours_stock_status), 24))) AS hour
    FROM (SELECT DISTINCT * FROM raw_retail_data)
    JOIN (SELECT record_id, calculated_count FROM hourly_mismatch_rows) USING (record_id)
)
