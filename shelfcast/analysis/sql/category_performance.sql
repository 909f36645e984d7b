-- uses: scorecards
SELECT slice AS level, try_cast(member AS BIGINT) AS category_id, products, stores, total_sales,
       avg_sales AS avg_sales_per_observation, total_stockout_hours, stockout_rate_pct,
       zero_sales_observations
FROM scorecards
WHERE slice IN ('management_group', 'first_category', 'second_category', 'third_category')
