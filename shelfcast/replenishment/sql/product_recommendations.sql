-- uses: forecast_recommendations
SELECT product_id, management_group_id, first_category_id, second_category_id, third_category_id,
       count(*) AS observations,
       round(sum(actual_sales), 2)::DOUBLE AS total_sales,
       round(sum(predicted_sales), 2)::DOUBLE AS predicted_sales,
       count(*) FILTER (stockout_risk = 'HIGH') AS high_risk_days,
       count(*) FILTER (replenishment_priority = 'HIGH') AS urgent_reorders,
       round(100 * sum(recommended_reorder_qty) / count(*)) / 100 AS avg_reorder_qty,
       round(10000 * high_risk_days / count(*)) / 100 AS high_risk_pct
FROM forecast_recommendations
GROUP BY ALL
