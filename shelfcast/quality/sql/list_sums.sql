-- Every report of the history with what its hourly lists add up to.
SELECT *,
       coalesce(list_sum(hours_stock_status[7:22]), 0)::BIGINT AS calculated_count,
       round(coalesce(list_sum([s FOR s IN hours_sale IF isfinite(s)]), 0), 4) AS hourly_sum,
       coalesce(len([s FOR s IN hours_stock_status IF s = 1]), 0) AS stockout_hours
FROM raw_retail_data
