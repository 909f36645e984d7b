-- uses: forecast_recommendations
SELECT store_id,
       count(*) AS products,
       round(sum(actual_sales), 2)::DOUBLE AS total_sales,
       round(sum(predicted_sales), 2)::DOUBLE AS predicted_sales,
       count(*) FILTER (stockout_risk = 'HIGH') AS high_risk_products,
       count(*) FILTER (replenishment_priority = 'HIGH') AS urgent_reorders,
       round(100 * sum(recommended_reorder_qty) / count(*)) / 100 AS avg_reorder_qty,
       round(10000 * high_risk_products / count(*)) / 100 AS high_risk_pct
FROM forecast_recommendations
GROUP BY store_id
