-- uses: fact_daily_build
WITH products AS (
    SELECT product_id,
           10000 * sum(sale_amount) / count(*) AS scaled_demand,
           10000 * count(*) FILTER (stockout_flag) / count(*) AS scaled_rate
    FROM fact_daily_build
    GROUP BY ALL
)
SELECT demand_group::INT AS demand_group,
       count(*) AS products,
       round(round(avg(scaled_demand), 7)) / 10000 AS avg_demand,
       round(round(avg(scaled_rate), 7)) / 100 AS stockout_rate_pct,
       (SELECT nullif(round(corr(scaled_demand, scaled_rate), 4), 'NaN') FROM products)
           AS demand_stockout_correlation
FROM (SELECT *, ntile(5) OVER (ORDER BY scaled_demand, product_id) AS demand_group FROM products)
GROUP BY demand_group
