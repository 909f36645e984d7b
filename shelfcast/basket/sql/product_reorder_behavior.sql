-- uses: counted_lines
SELECT product_id, product_name, aisle, department,
       count(*) AS purchase_count,
       count(*) FILTER (reordered = 1) AS reorder_count,
       round(10000 * reorder_count / count(*)) / 100 AS reorder_rate_pct,
       count(DISTINCT user_id) AS unique_users,
       round(100 * sum(add_to_cart_order) / count(*)) / 100 AS avg_cart_position,
       rank() OVER (ORDER BY count(*) DESC) AS popularity_rank,
       CASE WHEN reorder_rate_pct >= 60 THEN 'HIGH' WHEN reorder_rate_pct >= 35 THEN 'MEDIUM'
            ELSE 'LOW' END AS reorder_signal
FROM counted_lines
GROUP BY product_id, product_name, aisle, department
