-- uses: accepted_inventory_forms
SELECT min(submission_id) OVER record AS update_id,
       dt, store_id, product_id, sale_amount, stock_status, discount, holiday_flag, activity_flag,
       notes,
       min(submitted_at) OVER record AS created_at,
       submitted_at AS updated_at
FROM accepted_inventory_forms
WINDOW record AS (PARTITION BY dt, store_id, product_id)
QUALIFY row_number() OVER (record ORDER BY submitted_at DESC, submission_id DESC) = 1
