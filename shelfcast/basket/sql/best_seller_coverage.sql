-- uses: product_reorder_behavior
WITH best_sellers AS (
    SELECT product_name FROM product_reorder_behavior
    ORDER BY purchase_count DESC, product_id LIMIT 10
),
covered AS (
    SELECT order_id FROM order_products_prior JOIN basket_products USING (product_id)
    WHERE product_name IN (FROM best_sellers)
)
SELECT count(*) AS prior_orders,
       count(*) FILTER (order_id IN (FROM covered)) AS covered_orders,
       round(10000 * covered_orders / nullif(prior_orders, 0)) / 100 AS covered_pct
FROM (SELECT DISTINCT order_id FROM basket_orders WHERE eval_set = 'prior')
