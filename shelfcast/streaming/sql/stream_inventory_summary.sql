-- uses: inventory_update_summary
SELECT * FROM inventory_update_summary
