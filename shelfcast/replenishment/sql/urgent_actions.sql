-- uses: forecast_recommendations
SELECT row_number() OVER (ORDER BY recommended_reorder_qty DESC, dt DESC, store_id, product_id)::INT
           AS position,
       store_id, product_id, dt,
       round(predicted_sales, 2)::DOUBLE AS expected_demand,
       recommended_reorder_qty,
       risk_explanation
FROM forecast_recommendations
WHERE stockout_risk = 'HIGH' AND replenishment_priority = 'HIGH'
QUALIFY position <= 10
