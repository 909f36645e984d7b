-- uses: fact_daily_build
SELECT store_id, product_id,
       max(dt) AS latest_dt,
       count(*)::INT AS window_rows,
       avg(sale_amount) AS rolling_7_mean,
       sum(stockout_flag::INT)::INT AS rolling_7_stockout_days,
       CASE WHEN rolling_7_stockout_days >= 5 AND sum(sale_amount) >= 1.5 * count(*) THEN 'HIGH'
            WHEN rolling_7_stockout_days >= 3 OR sum(sale_amount) >= count(*) THEN 'MEDIUM'
            ELSE 'LOW' END AS stockout_risk
FROM (
    FROM fact_daily_build
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY dt DESC) <= 7
)
GROUP BY store_id, product_id
