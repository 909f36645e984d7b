-- uses: dim_store_build, dim_product_build
WITH stripped AS (
    SELECT DISTINCT submission_id, submitted_at, store_id, product_id,
           coalesce(decision_date, make_timestamp(epoch_us(submitted_at))::DATE) AS decision_date,
           recommended_qty, approved_qty,
           regexp_replace(COLUMNS('^(decision_status|notes|decided_by)$'),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM decision_submissions
    SEMI JOIN dim_store_build USING (store_id)
    SEMI JOIN dim_product_build USING (product_id)
)
SELECT min(submission_id) OVER record AS decision_id,
       decision_date, store_id, product_id,
       greatest(first_value(recommended_qty) OVER (record ORDER BY submitted_at, submission_id), 0)
           ::DECIMAL(10, 2) AS recommended_qty,
       greatest(approved_qty, 0)::DECIMAL(10, 2) AS approved_qty,
       upper(decision_status) AS decision_status,
       nullif(left(notes, 500), '') AS decision_notes,
       coalesce(nullif(decided_by, ''), 'Store Operations') AS decided_by,
       min(submitted_at) OVER record AS created_at,
       submitted_at AS updated_at
FROM stripped
WHERE recommended_qty IS NOT NULL AND approved_qty IS NOT NULL
  AND upper(decision_status) IN ('APPROVED', 'MODIFIED', 'REJECTED', 'DEFERRED')
WINDOW record AS (PARTITION BY decision_date, store_id, product_id)
QUALIFY row_number() OVER (record ORDER BY submitted_at DESC, submission_id DESC) = 1
