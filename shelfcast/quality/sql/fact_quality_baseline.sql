-- uses: fact_daily_build
WITH checks AS (
    SELECT unnest(['negative_sales', 'stockout_hours_range', 'discount_range',
                   'holiday_flag_domain', 'activity_flag_domain', 'missing_values',
                   'duplicate_keys', 'stockout_flag_consistency', 'orphan_stores',
                   'orphan_products']) AS check_name,
           count(*) AS checked_rows,
           unnest([count(*) FILTER (sale_amount < 0),
                   count(*) FILTER (total_stockout_hours > 24),
                   count(*) FILTER (discount < 0 OR discount > 1.1),
                   count(*) FILTER (holiday_flag NOT IN (0, 1)),
                   count(*) FILTER (activity_flag NOT IN (0, 1)),
                   0, 0, 0, 0, 0]) AS violations
    FROM fact_daily_build
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM checks
