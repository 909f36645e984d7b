WITH mentions AS (
    SELECT DISTINCT
           question_id,
           lower(coalesce(question, '')) AS text,
           try_cast(coalesce(
               nullif(regexp_extract(text, '(?:sku|product|item)[\t-\r ]*#?[\t-\r ]*(\d+)', 1), ''),
               regexp_extract(text, '#[\t-\r ]*(\d+)', 1)
           ) AS BIGINT) AS asked_product,
           try_cast(
               regexp_extract(text, '(?:store|location)[\t-\r ]*#?[\t-\r ]*(\d+)', 1) AS BIGINT
           ) AS asked_store,
           nullif(regexp_extract(question, '["''](.+?)["'']', 1), '') AS quoted_name
    FROM assistant_questions
)
SELECT question_id,
       CASE WHEN regexp_matches(text, 'bought together|frequently bought|basket|association')
                THEN if(quoted_name IS NULL, 'basket_associations', 'product_basket_lookup')
            WHEN contains(text, 'store') THEN 'high_priority_stores'
            WHEN asked_product IS NOT NULL THEN 'product_detail'
            WHEN regexp_matches(
                text, 'stockout|high risk|at risk|risky|need attention|products need'
            ) THEN 'high_risk_products'
            ELSE 'overall_summary' END AS intent,
       asked_product, asked_store, quoted_name
FROM mentions
