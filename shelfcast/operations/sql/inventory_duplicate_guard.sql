-- uses: accepted_inventory_forms
WITH outcomes AS (
    SELECT *,
           CASE WHEN row_number() OVER in_order = 1 THEN 'inserted'
                WHEN update_existing THEN 'updated' ELSE 'blocked' END AS outcome
    FROM accepted_inventory_forms
    WINDOW in_order AS (PARTITION BY dt, store_id, product_id ORDER BY submitted_at, submission_id)
)
SELECT submission_id, dt, store_id, product_id, outcome,
       last_value(if(outcome = 'blocked', NULL, submission_id) IGNORE NULLS) OVER (
           PARTITION BY dt, store_id, product_id ORDER BY submitted_at, submission_id
       ) AS standing_submission_id
FROM outcomes
