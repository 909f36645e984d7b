-- uses: forecast_recommendations, decision_upsert
SELECT store_id, product_id, predicted_sales, stockout_risk, replenishment_priority,
       recommended_reorder_qty,
       coalesce(decision_status[1] || lower(decision_status[2:]), 'Pending Review')
           AS decision_label,
       approved_qty,
       updated_at AS decided_at
FROM forecast_recommendations
LEFT JOIN (FROM decision_upsert WHERE decision_date = DATE '2024-06-25')
    USING (store_id, product_id)
WHERE dt = DATE '2024-06-24'
