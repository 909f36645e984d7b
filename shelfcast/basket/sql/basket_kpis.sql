-- uses: market_basket_rules
SELECT (SELECT count(*) FROM basket_products) AS total_products,
       (SELECT count(DISTINCT user_id) FROM basket_orders) AS total_users,
       (SELECT count(DISTINCT order_id) FROM basket_orders) AS total_orders,
       coalesce(round(10000 * sum((reordered = 1)::INT) / count(*)) / 100, 0)
           AS overall_reorder_rate,
       (SELECT count(*) FROM market_basket_rules) AS total_basket_rules
FROM (SELECT DISTINCT * FROM order_products_prior)
