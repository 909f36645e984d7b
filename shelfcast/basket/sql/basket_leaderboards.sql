-- uses: product_reorder_behavior
WITH entries AS (
    SELECT 'purchased' AS board, purchase_count AS score, * FROM product_reorder_behavior
    UNION ALL
    SELECT 'reordered', reorder_rate_pct, * FROM product_reorder_behavior
    WHERE purchase_count >= 1000
)
SELECT board,
       row_number() OVER (PARTITION BY board ORDER BY score DESC, product_id)::INT AS position,
       product_id, product_name, department, aisle, purchase_count, reorder_rate_pct, reorder_signal
FROM entries
QUALIFY position <= 20
