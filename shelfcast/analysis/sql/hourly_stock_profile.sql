-- uses: standing_reports
SELECT store_id,
       hour_of_day::INT AS hour_of_day,
       count(*) AS observations,
       count(*) FILTER (status = 1) AS stockout_observations,
       100 * stockout_observations / observations AS stockout_rate_pct,
       coalesce(sum(sold) FILTER (isfinite(sold)), 0) AS total_sales
FROM (
    SELECT store_id,
           unnest(range(24)) AS hour_of_day,
           unnest(hours_sale) AS sold,
           unnest(hours_stock_status) AS status
    FROM standing_reports
    WHERE len(hours_sale) = 24 AND len(hours_stock_status) = 24
)
GROUP BY store_id, hour_of_day
