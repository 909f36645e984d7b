-- uses: standing_reports
SELECT product_id, management_group_id, first_category_id, second_category_id, third_category_id
FROM standing_reports
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_id DESC) = 1
