-- uses: fact_daily_build
SELECT store_id, product_id,
       count(*) AS date_count,
       min(dt) AS first_dt,
       max(dt) AS last_dt,
       max(gap)::INT AS largest_gap_days,
       count(*) <> 90 AS incomplete
FROM (
    SELECT *, dt - lag(dt) OVER (PARTITION BY store_id, product_id ORDER BY dt) AS gap
    FROM fact_daily_build
)
GROUP BY ALL
