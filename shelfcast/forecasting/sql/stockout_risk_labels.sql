-- uses: test_days
SELECT * EXCLUDE (actual_sales, predicted_sales) FROM test_days
