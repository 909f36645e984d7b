-- uses: accepted_inventory_forms, inventory_duplicate_guard
-- A record's id is the least number among its unblocked forms of the first run that has any.
SELECT first_value(submission_id) OVER (
           record ORDER BY submitted_at >= TIMESTAMPTZ '2024-06-25 12:00:00+00', submission_id
       ) AS update_id,
       dt, store_id, product_id, sale_amount, stock_status, discount, holiday_flag, activity_flag,
       notes,
       submission_id AS standing_submission_id,
       min(submitted_at) OVER record AS created_at,
       submitted_at AS updated_at
FROM accepted_inventory_forms
SEMI JOIN (FROM inventory_duplicate_guard WHERE outcome <> 'blocked') USING (submission_id)
WINDOW record AS (PARTITION BY dt, store_id, product_id)
QUALIFY row_number() OVER (record ORDER BY submitted_at DESC, submission_id DESC) = 1
