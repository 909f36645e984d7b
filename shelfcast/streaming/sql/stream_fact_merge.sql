-- uses: complete_reports
SELECT store_id, product_id, dt, record_id, sale_amount, discount, total_stockout_hours,
       stockout_flag
FROM complete_reports
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id, dt ORDER BY dataset <> 'eval', record_id DESC
) = 1
