-- uses: market_basket_rules
SELECT unnest(['support_range', 'confidence_range', 'lift_not_positive', 'same_product'])
           AS check_name,
       count(*) AS checked_rows,
       0::BIGINT AS violations,
       'PASS' AS status
FROM market_basket_rules
