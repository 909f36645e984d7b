-- uses: product_reorder_behavior
SELECT department,
       count(*) AS product_count,
       round(sum(purchase_count) / count(*))::BIGINT AS avg_purchases,
       round(100 * sum(reorder_rate_pct::DECIMAL(5, 2)) / count(*)) / 100 AS avg_reorder_rate,
       max(purchase_count) AS max_purchases,
       CASE WHEN sum(reorder_rate_pct::DECIMAL(5, 2)) >= 55 * count(*) THEN 'HIGH'
            WHEN sum(reorder_rate_pct::DECIMAL(5, 2)) >= 35 * count(*) THEN 'MEDIUM'
            ELSE 'LOW' END AS dept_reorder_signal,
       string_agg(product_name, ', ' ORDER BY purchase_count DESC, product_id)
           FILTER (popularity_rank <= 3) AS top_products_example
FROM product_reorder_behavior
GROUP BY ALL
