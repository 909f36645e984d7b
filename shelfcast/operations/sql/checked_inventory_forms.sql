-- uses: dim_store_build, dim_product_build
-- Each inventory form once, with its parsed values and the first rule it breaks.
WITH parsed AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') AND dt >= '0001'
                THEN try_cast(dt AS DATE) END AS day,
           CASE WHEN regexp_full_match(sale_amount, ' *[+-]?\d+(\.\d+)? *')
                THEN try_cast(sale_amount AS DECIMAL(38, 24)) END AS sales,
           CASE WHEN regexp_full_match(discount, ' *[+-]?\d+(\.\d+)? *')
                THEN try_cast(discount AS DECIMAL(38, 24)) END AS percent_off
    FROM inventory_submissions
)
SELECT *,
       CASE WHEN dt IS NULL THEN 'date_required'
            WHEN day IS NULL THEN 'date_invalid'
            WHEN day > make_timestamp(epoch_us(submitted_at))::DATE THEN 'date_future'
            WHEN store_id IS NULL OR product_id IS NULL THEN 'id_required'
            WHEN sales IS NULL OR abs(sales) > 99999999.99 THEN 'sales_not_number'
            WHEN sales < 0 THEN 'sales_negative'
            WHEN (stock_status IN ('In Stock', 'Low Stock', 'Out of Stock')) IS NOT TRUE
                THEN 'status_invalid'
            WHEN percent_off IS NULL OR abs(percent_off) > 99999999.99 THEN 'discount_not_number'
            WHEN percent_off NOT BETWEEN 0 AND 100 THEN 'discount_range'
            WHEN store_id NOT IN (SELECT store_id FROM dim_store_build)
                OR product_id NOT IN (SELECT product_id FROM dim_product_build)
                THEN 'not_in_catalog'
       END AS reason
FROM parsed
