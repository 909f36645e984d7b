-- uses: forecast_recommendations
SELECT store_id, product_id, dt, actual_sales, predicted_sales, stockout_risk,
       replenishment_priority, recommended_reorder_qty,
       predicted_sales - actual_sales AS difference
FROM forecast_recommendations
