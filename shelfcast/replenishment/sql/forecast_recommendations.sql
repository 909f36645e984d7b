-- uses: test_days, dim_product_build
SELECT store_id, product_id, dt, actual_sales, predicted_sales, stockout_risk,
       management_group_id, first_category_id, second_category_id, third_category_id,
       greatest(round_even((7 * predicted_sales)::DOUBLE, 0), 1)::BIGINT AS recommended_reorder_qty,
       CASE WHEN stockout_risk = 'HIGH' AND predicted_sales >= 1.5 THEN 'HIGH'
            WHEN stockout_risk = 'MEDIUM' AND predicted_sales >= 1 THEN 'MEDIUM'
            ELSE 'LOW' END AS replenishment_priority,
       stockout_risk || ' risk: out of stock on '
           || rolling_7_stockout_days || ' of up to seven recent days, with sales averaging '
           || rolling_7_mean::DECIMAL(18, 8)::DECIMAL(12, 2) || ' units a day.' AS risk_explanation
FROM test_days JOIN dim_product_build USING (product_id)
