-- uses: forecast_recommendations
SELECT replenishment_priority,
       count(*) AS row_count,
       count(*) FILTER (stockout_risk = 'HIGH') AS high_risk_rows,
       count(*) FILTER (stockout_risk = 'MEDIUM') AS medium_risk_rows,
       count(*) FILTER (stockout_risk = 'LOW') AS low_risk_rows,
       sum(recommended_reorder_qty)::BIGINT AS total_units
FROM forecast_recommendations
GROUP BY ALL
