-- uses: forecast_recommendations
SELECT product_id, store_id,
       count(DISTINCT store_id) OVER (PARTITION BY product_id) AS stores_carrying,
       dt AS latest_dt,
       predicted_sales, stockout_risk, replenishment_priority, recommended_reorder_qty
FROM forecast_recommendations
QUALIFY dt = max(dt) OVER (PARTITION BY product_id, store_id)
