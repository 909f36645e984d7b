-- uses: unified_product_intelligence, market_basket_rules
SELECT (SELECT count(*) FROM product_reorder_behavior) AS product_rows,
       count(*) AS total_rules,
       (SELECT count(*) FROM department_signals) AS department_rows,
       (SELECT count(*) FROM unified_product_intelligence) AS unified_rows,
       avg(round(lift::DECIMAL(18, 6), 3)) AS avg_lift,
       max(round(lift::DECIMAL(18, 6), 3))::DOUBLE AS max_lift,
       (SELECT count(*) FROM product_reorder_behavior WHERE reorder_signal = 'HIGH')
           AS high_reorder_products,
       (SELECT 100 * avg((inventory_risk_level = 'HIGH')::INT) FROM unified_product_intelligence)
           AS pct_high_risk
FROM market_basket_rules
