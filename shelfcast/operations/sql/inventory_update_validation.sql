-- uses: checked_inventory_forms
SELECT submission_id, reason IS NULL AS accepted, reason FROM checked_inventory_forms
