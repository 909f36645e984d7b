-- uses: raw_datasets
-- The reports of both data sets that have every required column.
SELECT *,
       len([status FOR status IN hours_stock_status IF status = 1])::INT AS total_stockout_hours,
       total_stockout_hours > 0 AS stockout_flag
FROM raw_datasets
WHERE COLUMNS(* EXCLUDE (hours_sale)) IS NOT NULL
