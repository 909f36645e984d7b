-- uses: forecast_recommendations, alert_action_upsert
SELECT coalesce(replace(action_status, 'ACKNOWLEDGED', 'REVIEWED'), 'OPEN') AS status_group,
       row_number() OVER (
           PARTITION BY status_group
           ORDER BY stockout_risk <> 'HIGH', recommended_reorder_qty DESC, dt DESC,
                    store_id, product_id
       )::INT AS position,
       dt, store_id, product_id, actual_sales, predicted_sales, stockout_risk,
       replenishment_priority, recommended_reorder_qty,
       coalesce(action_status, 'OPEN') AS action_status,
       resolution_notes,
       updated_at AS action_updated_at
FROM forecast_recommendations LEFT JOIN alert_action_upsert USING (store_id, product_id)
WHERE stockout_risk IN ('HIGH', 'MEDIUM')
QUALIFY position <= 200
