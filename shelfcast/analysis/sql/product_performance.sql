-- uses: scorecards
SELECT try_cast(member AS BIGINT) AS product_id, observations, stores, total_sales,
       avg_sales AS avg_sales_per_observation, total_stockout_hours, stockout_observations,
       stockout_rate_pct, zero_sales_observations
FROM scorecards
WHERE slice = 'product'
