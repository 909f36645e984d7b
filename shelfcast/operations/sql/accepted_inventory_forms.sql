-- uses: checked_inventory_forms
-- The valid inventory forms, cleaned. Half a cent above an even cent rounds down.
SELECT submission_id, submitted_at, day AS dt, store_id, product_id,
       round(sales - if(sales % 0.02 = 0.005, 0.005, 0), 2)::DECIMAL(10, 2) AS sale_amount,
       stock_status,
       round(percent_off - if(percent_off % 0.02 = 0.005, 0.005, 0), 2)::DECIMAL(5, 2) AS discount,
       if(holiday_flag IN ('1', 'Yes'), 1, 0) AS holiday_flag,
       if(activity_flag IN ('1', 'Yes'), 1, 0) AS activity_flag,
       nullif(left(regexp_replace(notes, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 500), '')
           AS notes,
       update_existing
FROM checked_inventory_forms
WHERE reason IS NULL
