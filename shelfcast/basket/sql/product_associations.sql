-- uses: market_basket_rules
SELECT lower(antecedent_product) AS lookup_name,
       row_number() OVER (
           PARTITION BY lookup_name ORDER BY lift DESC, consequent_product, antecedent_product
       )::INT AS position,
       consequent_product AS associated_product, confidence, lift, support
FROM market_basket_rules
QUALIFY position <= 10
