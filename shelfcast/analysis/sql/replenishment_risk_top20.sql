-- uses: scorecards
SELECT try_cast(member AS BIGINT) AS product_id, observations, avg_sales AS avg_demand,
       total_sales, total_stockout_hours, stockout_rate_pct, zero_sales_pct,
       round((4000 * (rank() OVER (ORDER BY avg_sales) - 1)
              + 4000 * (rank() OVER (ORDER BY stockout_rate_pct) - 1)
              + 2000 * (rank() OVER (ORDER BY total_sales) - 1))
             / greatest(count(*) OVER () - 1, 1)) / 10000 AS replenishment_risk_score
FROM scorecards
WHERE slice = 'product'
ORDER BY replenishment_risk_score DESC, product_id
LIMIT 20
