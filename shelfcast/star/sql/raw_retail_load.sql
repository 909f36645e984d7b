-- uses: raw_datasets
SELECT dataset,
       count(record_id) AS source_rows,
       count(record_id) AS loaded_rows,
       min(dt) AS min_dt,
       max(dt) AS max_dt,
       count(DISTINCT dt) AS dates,
       count(DISTINCT city_id) AS cities,
       count(DISTINCT store_id) AS stores,
       count(DISTINCT product_id) AS products,
       count(*) FILTER (len(hours_sale) = 24) AS valid_hours_sale,
       count(*) FILTER (len(hours_stock_status) = 24) AS valid_stock_status,
       count(*) FILTER (len([s FOR s IN hours_stock_status IF s NOT IN (0, 1)]) > 0)
           AS invalid_status_rows,
       dates = last_day - first_day + 1 AND min_dt = first_day AND max_dt = last_day AS dates_ok,
       if(valid_hours_sale = loaded_rows AND valid_stock_status = loaded_rows
          AND invalid_status_rows = 0, 'PASS', 'FAIL') AS status
FROM (
    VALUES ('train', DATE '2024-03-28', DATE '2024-06-25'),
           ('eval', DATE '2024-06-26', DATE '2024-07-02')
) AS expected (dataset, first_day, last_day)
LEFT JOIN raw_datasets USING (dataset)
GROUP BY dataset, first_day, last_day
