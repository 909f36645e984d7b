-- The distinct lines of both line tables whose order, product, aisle and department are known.
SELECT *
FROM (
    SELECT DISTINCT * FROM order_products_prior
    UNION ALL
    SELECT DISTINCT * FROM order_products_train
)
JOIN (SELECT DISTINCT order_id, user_id FROM basket_orders) USING (order_id)
JOIN basket_products USING (product_id)
JOIN basket_aisles USING (aisle_id)
JOIN basket_departments USING (department_id)
