-- uses: inventory_update_upsert
SELECT row_number() OVER (ORDER BY updated_at DESC, created_at DESC, dt, store_id, product_id)::INT
           AS position,
       city_id,
       management_group_id,
       inventory_update_upsert.* EXCLUDE (update_id)
FROM inventory_update_upsert
JOIN dim_store_build USING (store_id)
JOIN dim_product_build USING (product_id)
QUALIFY position <= 10
