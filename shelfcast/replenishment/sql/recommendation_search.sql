-- uses: forecast_recommendations
WITH listed AS (
    SELECT *, unnest([
        {sort_by: 'recommended_reorder_qty', leads: false, score: recommended_reorder_qty},
        {sort_by: 'predicted_sales', leads: false, score: predicted_sales},
        {sort_by: 'stockout_risk', leads: stockout_risk = 'HIGH', score: recommended_reorder_qty}
    ], recursive := true)
    FROM forecast_recommendations
    WHERE dt = DATE '2024-06-24' AND stockout_risk IN ('HIGH', 'MEDIUM')
)
SELECT sort_by,
       row_number() OVER (
           PARTITION BY sort_by ORDER BY leads DESC, score DESC, store_id, product_id
       )::INT AS position,
       (position - 1) // 50 + 1 AS page,
       store_id, product_id, management_group_id, actual_sales, predicted_sales,
       stockout_risk, replenishment_priority, recommended_reorder_qty
FROM listed
QUALIFY position <= 500
