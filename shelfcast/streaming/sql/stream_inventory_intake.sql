-- uses: inventory_update_upsert
SELECT * EXCLUDE (update_id) FROM inventory_update_upsert
