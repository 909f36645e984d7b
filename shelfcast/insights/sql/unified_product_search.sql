-- uses: unified_product_intelligence
SELECT row_number() OVER (ORDER BY high_risk_pct DESC, urgent_reorders DESC, product_id)::INT
           AS position,
       *
FROM unified_product_intelligence
QUALIFY position <= 100
