-- uses: raw_datasets, raw_column_profile
WITH numbered AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY dataset ORDER BY dt) AS gap FROM raw_datasets
),
different AS (SELECT DISTINCT * EXCLUDE (record_id) FROM raw_datasets),
statuses AS (SELECT DISTINCT dataset, unnest(hours_stock_status) AS status FROM raw_datasets)
SELECT dataset,
       count(record_id) AS total_rows,
       total_rows - (SELECT count(*) FROM different WHERE dataset = sets.dataset) AS duplicate_rows,
       (SELECT sum(null_count)::BIGINT FROM raw_column_profile WHERE dataset = sets.dataset)
           AS missing_values,
       total_rows - count(dt) AS missing_dates,
       min(dt) AS min_dt,
       max(dt) AS max_dt,
       count(DISTINCT dt) AS unique_dates,
       nullif(max(gap), 0)::INT AS largest_gap_days,
       count(*) FILTER (sale_amount < 0) AS negative_sales,
       count(*) FILTER (sale_amount = 0) AS zero_sales,
       count(*) FILTER (sale_amount > 0) AS positive_sales,
       100 * zero_sales / nullif(total_rows, 0) AS zero_sales_pct,
       (SELECT coalesce(list(status ORDER BY status), []) FROM statuses
        WHERE dataset = sets.dataset AND status IS NOT NULL) AS status_values
FROM (VALUES ('train'), ('eval')) AS sets (dataset)
LEFT JOIN numbered USING (dataset)
GROUP BY dataset
