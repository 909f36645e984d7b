SELECT DISTINCT
       question_id,
       CASE WHEN regexp_matches(lower(question),
                'why is product|why is sku|why risk|at high risk|at risk|explain risk|'
                || 'risk explanation')
            THEN 'risk'
            WHEN regexp_matches(lower(question),
                'why was this reorder recommended|why reorder recommended|why recommendation|'
                || 'why recommended')
            THEN 'reason'
            WHEN regexp_matches(lower(question),
                'how much should i reorder|how much to reorder|reorder quantity|'
                || 'suggested reorder|how much to order')
            THEN 'quantity'
            WHEN regexp_matches(lower(question),
                'products need attention|high risk products|high-risk products|high risk query|'
                || 'high-risk query|urgent recommendations|urgent products')
            THEN 'products'
            WHEN regexp_matches(lower(question),
                'stores need attention|which store needs attention|store risk|show stores')
            THEN 'stores'
            WHEN regexp_matches(lower(question),
                'customer|purchase behavior|bought together|frequently bought|reorder behavior|'
                || 'popular products|market basket|basket association')
            THEN 'customers'
            ELSE 'detail' END AS topic
FROM assistant_questions
