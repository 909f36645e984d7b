-- uses: forecast_recommendations
SELECT row_number() OVER (
           ORDER BY predicted_sales DESC, recommended_reorder_qty DESC, store_id, product_id, dt
       )::INT AS position,
       store_id, product_id, dt,
       management_group_id, first_category_id, second_category_id, third_category_id,
       actual_sales, predicted_sales, stockout_risk, recommended_reorder_qty, replenishment_priority
FROM forecast_recommendations
WHERE replenishment_priority = 'HIGH'
QUALIFY position <= 20
