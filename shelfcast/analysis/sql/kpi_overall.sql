-- uses: fact_daily_build
SELECT count(*) AS total_observations,
       count(DISTINCT store_id) AS total_stores,
       count(DISTINCT product_id) AS total_products,
       count(DISTINCT (store_id, product_id)) AS store_product_combinations,
       count(DISTINCT dt) AS total_days,
       round(sum(sale_amount), 2)::DOUBLE AS total_sales,
       round(10000 * sum(sale_amount) / count(*)) / 10000 AS average_daily_sales,
       sum(total_stockout_hours)::BIGINT AS total_stockout_hours,
       round(10000 * sum(stockout_flag::INT) / count(*)) / 100 AS stockout_rate_pct,
       count(*) FILTER (sale_amount = 0) AS zero_sales_observations
FROM fact_daily_build
