-- uses: product_reorder_behavior
WITH prior_orders AS (
    SELECT DISTINCT order_id, user_id FROM basket_orders WHERE eval_set = 'prior'
),
core_names AS (
    SELECT product_name FROM product_reorder_behavior
    ORDER BY purchase_count DESC, product_id LIMIT 300
),
core_shoppers AS (
    SELECT user_id FROM prior_orders GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 20000
)
SELECT order_id, user_id,
       count(*) AS kept_lines,
       list(DISTINCT product_name ORDER BY product_name) AS items
FROM (SELECT DISTINCT * FROM order_products_prior)
JOIN prior_orders USING (order_id)
JOIN basket_products USING (product_id)
WHERE user_id IN (FROM core_shoppers) AND product_name IN (FROM core_names)
GROUP BY ALL
HAVING kept_lines >= 2
