-- uses: scorecards
SELECT slice AS factor, member AS label, if(slice = 'weekday', first_weekday, NULL) AS day_number,
       observations, total_stockout_hours, avg_stockout_hours, stockout_rate_pct, avg_sales
FROM scorecards
WHERE slice IN ('weekday', 'holiday')
