-- uses: market_basket_rules
SELECT row_number() OVER (ORDER BY lift DESC, antecedent_product, consequent_product)::INT
           AS position,
       antecedent_product, consequent_product, support, confidence, lift
FROM market_basket_rules
WHERE lift >= 1.5
QUALIFY position <= 50
