-- One row per prior order with at least two named lines and each name in it.
SELECT DISTINCT order_id, product_name AS name
FROM (SELECT DISTINCT * FROM order_products_prior)
JOIN basket_products USING (product_id)
WHERE product_name IS NOT NULL
  AND order_id IN (SELECT order_id FROM basket_orders WHERE eval_set = 'prior')
QUALIFY count(*) OVER (PARTITION BY order_id) >= 2
