-- uses: dimension_conflicts
WITH pair_dates AS (
    SELECT count(DISTINCT dt) AS dates
    FROM raw_retail_eval
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY store_id, product_id
)
SELECT count(*) AS eval_rows,
       min(dt) AS min_date,
       max(dt) AS max_date,
       count(DISTINCT dt) AS unique_dates,
       count(DISTINCT store_id) AS stores,
       count(DISTINCT product_id) AS products,
       (SELECT count(DISTINCT store_id)
        FROM raw_retail_eval ANTI JOIN raw_retail_data USING (store_id)) AS stores_not_in_train,
       (SELECT count(DISTINCT product_id)
        FROM raw_retail_eval ANTI JOIN raw_retail_data USING (product_id)) AS products_not_in_train,
       (SELECT count(*) FROM pair_dates) AS pairs,
       (SELECT min(dates) FROM pair_dates) AS minimum_dates,
       (SELECT max(dates) FROM pair_dates) AS maximum_dates,
       (SELECT avg(dates) FROM pair_dates) AS average_dates,
       (SELECT count(DISTINCT entity_id) FROM dimension_conflicts
        WHERE dataset = 'eval' AND entity = 'product') AS inconsistent_products,
       (SELECT max(dt) FROM raw_retail_data) AS train_max_date,
       min(dt) > (SELECT max(dt) FROM raw_retail_data) AS eval_after_train
FROM raw_retail_eval
