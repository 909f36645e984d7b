-- uses: question_intents, market_basket_rules
SELECT question_id,
       row_number() OVER (
           PARTITION BY question_id ORDER BY lift DESC, antecedent_product, consequent_product
       )::INT AS position,
       antecedent_product, consequent_product, confidence, lift
FROM question_intents
JOIN market_basket_rules ON contains(lower(antecedent_product), lower(quoted_name))
WHERE intent = 'product_basket_lookup'
QUALIFY position <= 10
