-- uses: scorecards
SELECT member AS stockout_severity,
       observations,
       round(10000 * observations / sum(observations) OVER ()) / 100 AS percentage,
       avg_sales
FROM scorecards
WHERE slice = 'severity'
