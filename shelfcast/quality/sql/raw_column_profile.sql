-- uses: raw_datasets
WITH cells AS (
    FROM (
        SELECT dataset, record_id, COLUMNS(* EXCLUDE (dataset, record_id))::VARCHAR
        FROM (VALUES ('train'), ('eval')) AS sets (dataset)
        LEFT JOIN raw_datasets USING (dataset)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, record_id))))
)
SELECT dataset,
       column_name,
       count(record_id) AS total_rows,
       total_rows - count(cell) AS null_count,
       CASE WHEN suffix(column_name, '_id') OR column_name = 'dt' THEN count(DISTINCT cell) END
           AS distinct_count
FROM cells
GROUP BY dataset, column_name
