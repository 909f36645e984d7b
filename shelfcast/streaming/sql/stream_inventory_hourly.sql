-- uses: accepted_inventory_forms
SELECT to_timestamp(3600 * clock_hour) AS window_start,
       to_timestamp(3600 * (clock_hour + 1)) AS window_end,
       stock_status,
       count(*) AS forms,
       sum(sale_amount)::DECIMAL(20, 2) AS sales_reported
FROM (SELECT *, epoch_us(submitted_at) // 3600000000 AS clock_hour FROM accepted_inventory_forms)
GROUP BY ALL
