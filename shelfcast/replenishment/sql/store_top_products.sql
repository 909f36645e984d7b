-- uses: forecast_recommendations
WITH pairs AS (
    FROM forecast_recommendations
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id ORDER BY recommended_reorder_qty DESC, dt DESC
    ) = 1
)
SELECT store_id,
       row_number() OVER (
           PARTITION BY store_id ORDER BY recommended_reorder_qty DESC, product_id
       )::INT AS position,
       product_id, dt, predicted_sales, stockout_risk, replenishment_priority,
       recommended_reorder_qty
FROM pairs
QUALIFY position <= 5
