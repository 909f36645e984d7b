-- uses: scoped_recommendations
SELECT scope, entity_id, store_id, product_id, dt, predicted_sales, stockout_risk,
       replenishment_priority, recommended_reorder_qty
FROM scoped_recommendations
QUALIFY row_number() OVER (
    PARTITION BY scope, entity_id
    ORDER BY list_position(['HIGH', 'MEDIUM', 'LOW'], stockout_risk),
             recommended_reorder_qty DESC, dt DESC, store_id, product_id
) = 1
