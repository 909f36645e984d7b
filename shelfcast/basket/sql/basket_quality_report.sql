WITH lines AS (
    SELECT 'order_products_prior' AS name, * FROM order_products_prior
    UNION ALL
    SELECT 'order_products_train', * FROM order_products_train
),
keyed AS (
    SELECT 'basket_departments' AS name, [department_id] AS id FROM basket_departments
    UNION ALL SELECT 'basket_aisles', [aisle_id] FROM basket_aisles
    UNION ALL SELECT 'basket_products', [product_id] FROM basket_products
    UNION ALL SELECT 'basket_orders', [order_id] FROM basket_orders
    UNION ALL SELECT name, [order_id, product_id] FROM lines
),
findings (check_name, subject) AS (
    SELECT 'row_count', name FROM keyed
    UNION ALL SELECT 'duplicate_keys', name FROM keyed GROUP BY name, id HAVING count(*) > 1
    UNION ALL SELECT 'nulls', 'basket_products.product_name'
              FROM basket_products WHERE product_name IS NULL
    UNION ALL SELECT 'nulls', 'basket_products.aisle_id' FROM basket_products WHERE aisle_id IS NULL
    UNION ALL SELECT 'nulls', 'basket_products.department_id'
              FROM basket_products WHERE department_id IS NULL
    UNION ALL SELECT 'nulls', 'basket_orders.days_since_prior_order'
              FROM basket_orders WHERE days_since_prior_order IS NULL
    UNION ALL SELECT 'orphans', 'basket_products.aisle_id'
              FROM basket_products ANTI JOIN basket_aisles USING (aisle_id)
    UNION ALL SELECT 'orphans', 'basket_products.department_id'
              FROM basket_products ANTI JOIN basket_departments USING (department_id)
    UNION ALL SELECT 'orphans', name || '.order_id'
              FROM lines ANTI JOIN basket_orders USING (order_id)
    UNION ALL SELECT 'orphans', name || '.product_id'
              FROM lines ANTI JOIN basket_products USING (product_id)
    UNION ALL SELECT 'out_of_range', name || '.reordered' FROM lines WHERE reordered NOT IN (0, 1)
    UNION ALL SELECT 'out_of_range', 'basket_orders.order_dow'
              FROM basket_orders WHERE order_dow NOT BETWEEN 0 AND 6
    UNION ALL SELECT 'eval_set', eval_set FROM basket_orders
),
checks (check_name, subject) AS (
    SELECT kind, unnest(['basket_departments', 'basket_aisles', 'basket_products', 'basket_orders',
                         'order_products_prior', 'order_products_train'])
    FROM (VALUES ('row_count'), ('duplicate_keys')) AS kinds (kind)
    UNION SELECT 'nulls', unnest(['basket_products.product_name', 'basket_products.aisle_id',
                                  'basket_products.department_id',
                                  'basket_orders.days_since_prior_order'])
    UNION SELECT 'orphans', unnest([
        'basket_products.aisle_id', 'basket_products.department_id',
        'order_products_prior.order_id', 'order_products_prior.product_id',
        'order_products_train.order_id', 'order_products_train.product_id'])
    UNION SELECT 'out_of_range', unnest([
        'order_products_prior.reordered', 'order_products_train.reordered',
        'basket_orders.order_dow'])
    UNION SELECT 'eval_set', eval_set FROM basket_orders
)
SELECT check_name,
       subject,
       count(findings.subject) AS found,
       CASE WHEN check_name IN ('row_count', 'eval_set')
                 OR subject = 'basket_orders.days_since_prior_order' THEN 'INFO'
            WHEN found = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM checks LEFT JOIN findings USING (check_name, subject)
GROUP BY check_name, subject
