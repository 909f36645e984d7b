-- Both raw tables, labelled.
SELECT 'train' AS dataset, * FROM raw_retail_data
UNION ALL
SELECT 'eval', * FROM raw_retail_eval
