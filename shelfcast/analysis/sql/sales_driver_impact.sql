-- uses: scorecards
SELECT slice AS factor, member AS band, observations, avg_sales, total_sales, zero_sales_pct
FROM scorecards
WHERE slice IN ('discount', 'holiday', 'activity', 'rain', 'temperature', 'stockout')
