-- uses: forecast_recommendations
WITH urgent AS (
    SELECT product_id,
           count(*) AS high_risk_stores,
           round(10000 * sum(predicted_sales) / (100 * count(*))) / 100 AS avg_predicted_sales,
           round(10 * sum(recommended_reorder_qty) / count(*)) / 10 AS avg_reorder_qty,
           replenishment_priority
    FROM forecast_recommendations
    WHERE stockout_risk = 'HIGH' AND replenishment_priority = 'HIGH'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY high_risk_stores DESC, avg_predicted_sales DESC, product_id)::INT
           AS position,
       *,
       printf('Product %d: high risk on %d store-days, %.2f units a day expected, '
                  || 'reorder about %.1f',
              product_id, high_risk_stores, avg_predicted_sales, avg_reorder_qty) AS message_line
FROM urgent
QUALIFY position <= 10
