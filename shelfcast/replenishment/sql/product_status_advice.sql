-- uses: product_status_board
SELECT attention_position, product_id, department, status,
       len(store_ids)::INT AS stores,
       'At high risk on ' || round(high_risk_pct)::INT || '% of its store-days. '
           || CASE status WHEN 'Action Required' THEN 'Raise its orders across the network.'
                          WHEN 'Attention'
                              THEN 'Check the affected stores before their next delivery.'
                          ELSE 'No change is needed.' END AS advice
FROM product_status_board
