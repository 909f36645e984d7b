WITH keyed AS (
    FROM raw_retail_data WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND dt IS NOT NULL
),
day_keys AS (SELECT store_id, product_id, dt, count(*) AS copies FROM keyed GROUP BY ALL),
moved_stores AS (SELECT store_id FROM keyed GROUP BY ALL HAVING count(DISTINCT city_id) > 1),
moved_products AS (
    SELECT product_id FROM keyed GROUP BY ALL
    HAVING greatest(count(DISTINCT management_group_id), count(DISTINCT first_category_id),
                    count(DISTINCT second_category_id), count(DISTINCT third_category_id)) > 1
),
figures AS (
    SELECT (SELECT count(*) FROM raw_retail_data) AS total_rows,
           (SELECT count(*) FROM raw_retail_data) - (SELECT count(*) FROM keyed) AS null_key_rows,
           (SELECT count(*) FROM day_keys) AS distinct_keys,
           (SELECT count(*) FROM day_keys WHERE copies > 1) AS duplicate_key_groups,
           (SELECT coalesce(sum(copies), 0)::BIGINT FROM day_keys WHERE copies > 1)
               AS duplicate_key_rows,
           (SELECT count(*) FROM moved_stores) AS multi_city_stores,
           (SELECT count(*) FROM moved_products) AS inconsistent_products,
           count(*) AS pairs,
           min(dates) AS min_dates,
           max(dates) AS max_dates,
           avg(dates) AS avg_dates
    FROM (SELECT count(*) AS dates FROM day_keys GROUP BY store_id, product_id)
)
SELECT *,
       if(duplicate_key_groups + multi_city_stores + inconsistent_products = 0, 'PASS', 'WARNING')
           AS status
FROM figures
