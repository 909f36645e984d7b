-- uses: forecast_recommendations
SELECT count(*) AS total_predictions,
       count(DISTINCT store_id) AS total_stores,
       count(DISTINCT product_id) AS total_products,
       round(sum(actual_sales), 2)::DOUBLE AS total_actual_sales,
       round(sum(predicted_sales), 2)::DOUBLE AS total_predicted_sales,
       round(10000 * sum(actual_sales) / count(*)) / 10000 AS avg_actual_sales,
       round(10000 * sum(predicted_sales) / count(*)) / 10000 AS avg_predicted_sales,
       count(*) FILTER (stockout_risk = 'HIGH') AS high_risk_products,
       count(*) FILTER (stockout_risk = 'MEDIUM') AS medium_risk_products,
       count(*) FILTER (stockout_risk = 'LOW') AS low_risk_products,
       count(*) FILTER (replenishment_priority = 'HIGH') AS high_priority_reorders,
       count(*) FILTER (replenishment_priority = 'MEDIUM') AS medium_priority_reorders,
       count(*) FILTER (replenishment_priority = 'LOW') AS low_priority_reorders,
       round(100 * sum(recommended_reorder_qty) / count(*)) / 100 AS avg_reorder_qty
FROM forecast_recommendations
