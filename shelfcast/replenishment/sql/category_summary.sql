-- uses: product_recommendations
SELECT management_group_id, first_category_id, second_category_id, third_category_id,
       count(*) AS products,
       sum(total_sales::DECIMAL(18, 2))::DOUBLE AS total_sales,
       sum(predicted_sales::DECIMAL(18, 2))::DOUBLE AS predicted_sales,
       sum(high_risk_days)::BIGINT AS high_risk_days,
       sum(urgent_reorders)::BIGINT AS urgent_reorders,
       round(100 * sum(avg_reorder_qty::DECIMAL(18, 2)) / count(*)) / 100 AS avg_reorder_qty,
       round(10000 * sum(high_risk_days) / sum(observations)) / 100 AS high_risk_pct
FROM product_recommendations
GROUP BY ALL
