-- uses: dim_store_build, dim_product_build
WITH stripped AS (
    SELECT DISTINCT submission_id, submitted_at, store_id, product_id, alert_severity,
           regexp_replace(COLUMNS('^(action_status|notes)$'),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM alert_submissions
    SEMI JOIN dim_store_build USING (store_id)
    SEMI JOIN dim_product_build USING (product_id)
)
SELECT min(submission_id) OVER record AS action_id,
       store_id, product_id, alert_severity,
       upper(action_status) AS action_status,
       nullif(left(notes, 500), '') AS resolution_notes,
       submitted_at AS updated_at
FROM stripped
WHERE length(alert_severity) <= 15
  AND upper(action_status) IN ('OPEN', 'REVIEWED', 'ACKNOWLEDGED', 'RESOLVED')
WINDOW record AS (PARTITION BY store_id, product_id)
QUALIFY row_number() OVER (record ORDER BY submitted_at DESC, submission_id DESC) = 1
