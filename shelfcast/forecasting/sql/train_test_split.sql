-- uses: feature_table_build
WITH assigned AS (
    SELECT dt, if(dt <= DATE '2024-06-18', 'train', 'test') AS split
    FROM feature_table_build
    WHERE target_next_day_sales IS NOT NULL AND dt <= DATE '2024-06-24'
)
SELECT split,
       count(dt) AS row_count,
       min(dt) AS min_dt,
       max(dt) AS max_dt,
       100 * count(dt) / nullif(sum(count(dt)) OVER (), 0) AS share_pct
FROM (VALUES ('train'), ('test')) AS splits (split)
LEFT JOIN assigned USING (split)
GROUP BY split
