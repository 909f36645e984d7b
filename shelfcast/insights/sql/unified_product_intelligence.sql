-- uses: product_recommendations, department_signals
SELECT product_id, management_group_id, first_category_id, second_category_id, third_category_id,
       total_sales, predicted_sales, high_risk_days, urgent_reorders,
       round(avg_reorder_qty::DECIMAL(18, 2), 1)::DOUBLE AS avg_reorder_qty,
       high_risk_pct,
       CASE WHEN high_risk_pct >= 50 THEN 'HIGH' WHEN high_risk_pct >= 20 THEN 'MEDIUM'
            ELSE 'LOW' END AS inventory_risk_level,
       CASE WHEN urgent_reorders >= 5 AND high_risk_pct >= 50 THEN 'HIGH'
            WHEN urgent_reorders >= 2 OR high_risk_pct >= 20 THEN 'MEDIUM'
            ELSE 'LOW' END AS replenishment_priority,
       avg_reorder_rate AS basket_reorder_rate,
       dept_reorder_signal AS basket_reorder_signal,
       top_products_example AS basket_example_products,
       CASE WHEN high_risk_pct >= 50 AND dept_reorder_signal = 'HIGH' THEN 'URGENT'
            WHEN high_risk_pct >= 50 AND dept_reorder_signal = 'MEDIUM' THEN 'HIGH PRIORITY'
            WHEN high_risk_pct >= 20 AND dept_reorder_signal = 'HIGH' THEN 'MEDIUM PRIORITY'
            WHEN urgent_reorders = 0 AND high_risk_pct < 10 THEN 'LOW PRIORITY'
            ELSE 'REVIEW' END AS recommendation,
       'The basket signal is only a proxy: it describes the produce department of '
           || 'unrelated grocery orders, not this product.' AS integration_note
FROM (SELECT *, 'produce' AS department FROM product_recommendations)
JOIN department_signals USING (department)
