-- uses: forecast_recommendations
SELECT ['store_group', 'store', 'group', 'network'][grouping(store_id, management_group_id) + 1]
           AS scope,
       store_id,
       management_group_id,
       count(*) FILTER (stockout_risk = 'HIGH') AS high_count,
       count(*) FILTER (stockout_risk = 'MEDIUM') AS medium_count,
       count(*) FILTER (stockout_risk = 'LOW') AS low_count,
       count(*) AS total_count,
       count(*) FILTER (replenishment_priority = 'HIGH') AS urgent_orders,
       coalesce(sum(recommended_reorder_qty), 0)::BIGINT AS total_units
FROM forecast_recommendations
WHERE dt = DATE '2024-06-24'
GROUP BY CUBE (store_id, management_group_id)
