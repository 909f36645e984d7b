-- uses: list_sums
SELECT DISTINCT
       record_id, store_id, product_id, dt,
       (len(hours_sale) = 24 AND len(hours_stock_status) = 24) IS NOT TRUE AS bad_length,
       (len([s FOR s IN hours_stock_status IF s IS NULL OR s NOT IN (0, 1)]) > 0) IS TRUE
           AS bad_status,
       (stock_hour6_22_cnt <> calculated_count) IS TRUE AS count_mismatch,
       (sale_amount <> hourly_sum) IS TRUE AS sales_mismatch,
       calculated_count,
       hourly_sum
FROM list_sums
WHERE bad_length OR bad_status OR count_mismatch OR sales_mismatch
