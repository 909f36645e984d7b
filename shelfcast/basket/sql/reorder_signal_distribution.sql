-- uses: product_reorder_behavior
SELECT reorder_signal,
       count(*) AS product_count,
       round(100 * sum(reorder_rate_pct::DECIMAL(5, 2)) / count(*)) / 100 AS avg_reorder_rate
FROM product_reorder_behavior
GROUP BY ALL
