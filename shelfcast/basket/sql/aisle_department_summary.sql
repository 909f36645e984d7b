-- uses: product_reorder_behavior
SELECT level,
       name,
       count(*) AS product_count,
       sum(purchase_count)::BIGINT AS total_purchases,
       sum(reorder_count)::BIGINT AS total_reorders,
       round(100 * sum(reorder_rate_pct::DECIMAL(5, 2)) / count(*)) / 100 AS avg_reorder_rate,
       row_number() OVER (PARTITION BY level ORDER BY total_purchases DESC, name)::INT AS position
FROM product_reorder_behavior UNPIVOT (name FOR level IN (department, aisle))
GROUP BY level, name
