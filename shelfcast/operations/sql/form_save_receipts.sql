-- uses: checked_inventory_forms, dim_store_build, dim_product_build
WITH forms AS (
    SELECT 'inventory' AS form_type, submission_id, reason, day, store_id, product_id
    FROM checked_inventory_forms
    UNION
    SELECT 'decision', submission_id,
           CASE WHEN store_id IS NULL OR product_id IS NULL
                    OR recommended_qty IS NULL OR approved_qty IS NULL THEN 'value_required'
                WHEN regexp_full_match(upper(decision_status),
                    '[\t-\r\x85\pZ]*(APPROVED|MODIFIED|REJECTED|DEFERRED)[\t-\r\x85\pZ]*'
                ) IS NOT TRUE THEN 'status_invalid'
                WHEN store_id NOT IN (SELECT store_id FROM dim_store_build)
                    OR product_id NOT IN (SELECT product_id FROM dim_product_build)
                    THEN 'not_in_catalog'
           END,
           coalesce(decision_date, make_timestamp(epoch_us(submitted_at))::DATE), store_id, product_id
    FROM decision_submissions
)
SELECT form_type, submission_id,
       reason IS NULL AS saved,
       saved AND submission_id = min(submission_id) OVER record AS is_new,
       reason,
       if(saved, day, NULL) AS record_date,
       store_id, product_id,
       if(saved, min(submission_id) OVER record, NULL) AS stored_id
FROM forms
WINDOW record AS (PARTITION BY form_type, reason, day, store_id, product_id)
