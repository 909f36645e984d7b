-- uses: complete_reports
-- The history's last complete report of each store, product and day, with all its columns.
SELECT * EXCLUDE (dataset)
FROM complete_reports
WHERE dataset = 'train'
QUALIFY row_number() OVER (PARTITION BY store_id, product_id, dt ORDER BY record_id DESC) = 1
