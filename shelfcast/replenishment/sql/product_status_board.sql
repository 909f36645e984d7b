-- uses: product_recommendations
SELECT product_id,
       CASE management_group_id
           WHEN 0 THEN 'Leafy & Green Vegetables'
           WHEN 1 THEN 'Root Vegetables & Tubers'
           WHEN 2 THEN 'Fresh Fruits & Berries'
           WHEN 3 THEN 'Herbs & Seasonings'
           WHEN 4 THEN 'Specialty & Organic Produce'
           WHEN 5 THEN 'Pre-cut & Packaged Fresh'
           WHEN 6 THEN 'General Perishable Produce'
           ELSE 'Category ' || management_group_id
       END AS department,
       high_risk_pct,
       predicted_sales,
       CASE WHEN high_risk_pct >= 50 THEN 'Action Required'
            WHEN high_risk_pct >= 20 THEN 'Attention' ELSE 'Good' END AS status,
       CASE status WHEN 'Good' THEN 'LOW' WHEN 'Attention' THEN 'MEDIUM' ELSE 'HIGH' END
           AS priority,
       count(*) OVER (PARTITION BY status) AS products_in_status,
       row_number() OVER (ORDER BY high_risk_pct DESC, predicted_sales DESC, product_id)
           AS attention_position,
       store_ids
FROM product_recommendations
JOIN (
    SELECT product_id, list(DISTINCT store_id ORDER BY store_id) AS store_ids
    FROM forecast_recommendations
    GROUP BY ALL
) USING (product_id)
