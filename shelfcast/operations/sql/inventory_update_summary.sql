-- uses: inventory_update_upsert
SELECT count(*) AS total_records,
       count(DISTINCT store_id) AS stores_covered,
       count(DISTINCT product_id) AS products_covered,
       coalesce(sum(sale_amount), 0)::DECIMAL(20, 2) AS total_sales_recorded,
       count(*) FILTER (stock_status = 'Out of Stock') AS out_of_stock_count,
       count(*) FILTER (stock_status = 'Low Stock') AS low_stock_count,
       count(*) FILTER (stock_status = 'In Stock') AS in_stock_count
FROM inventory_update_upsert
