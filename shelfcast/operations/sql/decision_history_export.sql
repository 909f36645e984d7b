-- uses: decision_upsert
SELECT row_number() OVER (ORDER BY updated_at DESC, decision_date, store_id, product_id)
           AS position,
       decision_date, store_id, city_id, product_id, management_group_id,
       recommended_qty, approved_qty,
       if(decision_status = 'REJECTED', 0, approved_qty)::DECIMAL(10, 2) AS final_qty,
       decision_status, decision_notes, decided_by, created_at, updated_at
FROM decision_upsert
JOIN dim_store_build USING (store_id)
JOIN dim_product_build USING (product_id)
WHERE decision_date >= DATE '2024-06-25'
