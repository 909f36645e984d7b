-- uses: fact_daily_build
-- The test rows with the next sale, the three-report forecast and the risk, from exact sums.
WITH windows AS (
    SELECT store_id, product_id, dt,
           lead(sale_amount) OVER (PARTITION BY store_id, product_id ORDER BY dt) AS actual_sales,
           round(10000 * sum(sale_amount) OVER last_three / count(*) OVER last_three) AS forecast,
           sum(sale_amount) OVER last_seven AS sales,
           count(*) OVER last_seven AS reports,
           sum(stockout_flag::INT) OVER last_seven AS stockouts
    FROM fact_daily_build
    WINDOW last_three AS (PARTITION BY store_id, product_id ORDER BY dt ROWS 2 PRECEDING),
           last_seven AS (PARTITION BY store_id, product_id ORDER BY dt ROWS 6 PRECEDING)
)
SELECT store_id, product_id, dt, actual_sales,
       (forecast::BIGINT * 0.0001)::DECIMAL(12, 4) AS predicted_sales,
       sales / reports AS rolling_7_mean,
       stockouts::INT AS rolling_7_stockout_days,
       CASE WHEN stockouts >= 5 AND sales >= 1.5 * reports THEN 'HIGH'
            WHEN stockouts >= 3 OR sales >= reports THEN 'MEDIUM'
            ELSE 'LOW' END AS stockout_risk
FROM windows
WHERE dt BETWEEN DATE '2024-06-19' AND DATE '2024-06-24' AND actual_sales IS NOT NULL
