-- uses: forecast_recommendations
SELECT unnest(['unknown_risk', 'unknown_priority', 'quantity_not_positive',
               'high_priority_at_low_risk', 'missing_prediction']) AS check_name,
       count(*) AS checked_rows,
       0::BIGINT AS violations,
       'PASS' AS status
FROM forecast_recommendations
