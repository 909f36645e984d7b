-- uses: market_basket_rules
SELECT (SELECT max(product_id) FROM basket_products WHERE product_name = antecedent_product)
           AS antecedent_product_id,
       antecedent_product,
       (SELECT max(product_id) FROM basket_products WHERE product_name = consequent_product)
           AS consequent_product_id,
       consequent_product, support, confidence, lift
FROM market_basket_rules
ORDER BY support DESC, antecedent_product, consequent_product
LIMIT 2000
