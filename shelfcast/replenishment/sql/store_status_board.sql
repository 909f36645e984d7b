-- uses: store_recommendations, dim_store_build
SELECT store_id, city_id, high_risk_pct, predicted_sales,
       CASE WHEN high_risk_pct >= 15 THEN 'Action Required'
            WHEN high_risk_pct >= 10 THEN 'Attention' ELSE 'Good' END AS status,
       count(*) OVER (PARTITION BY status) AS stores_in_status,
       row_number() OVER (ORDER BY high_risk_pct DESC, store_id) AS risk_position,
       row_number() OVER (ORDER BY predicted_sales DESC, store_id) AS demand_position,
       CASE status
           WHEN 'Action Required'
               THEN 'Shelves run empty often here. Settle the high-risk reorders today.'
           WHEN 'Attention'
               THEN 'Some lines are running short. Check them before the next delivery.'
           ELSE 'Stock keeps up with demand. Stay with the usual delivery plan.'
       END AS advice
FROM store_recommendations JOIN dim_store_build USING (store_id)
