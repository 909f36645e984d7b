-- uses: decision_upsert
SELECT ['store', 'product', 'all'][grouping(store_id, product_id)] AS scope,
       coalesce(store_id, product_id) AS entity_id,
       count(*) AS total_decisions,
       count(*) FILTER (decision_status = 'APPROVED') AS approved_count,
       count(*) FILTER (decision_status = 'MODIFIED') AS modified_count,
       count(*) FILTER (decision_status = 'REJECTED') AS rejected_count,
       count(*) FILTER (decision_status = 'DEFERRED') AS deferred_count,
       coalesce(sum(approved_qty), 0)::DECIMAL(20, 2) AS total_approved_units,
       count(DISTINCT store_id) AS stores_covered,
       count(DISTINCT product_id) AS products_covered
FROM decision_upsert
GROUP BY GROUPING SETS ((), (store_id), (product_id))
