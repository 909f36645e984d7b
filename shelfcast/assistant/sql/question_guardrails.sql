SELECT DISTINCT
       question_id,
       CASE WHEN regexp_matches(lower(question),
                'weather|joke|president|write an email|write a letter|recipe|sports|football|'
                || 'cricket|movie|politics|what is the capital|sing a song|poem|coding|'
                || 'python code|translate|who won|how old are you|who are you')
            AND NOT regexp_matches(lower(question),
                'stock|inventory|store|product|sku|reorder|replenish|demand|forecast|risk|sales|'
                || 'basket|customer|category|urgent|attention')
            THEN 'unrelated'
            WHEN regexp_matches(lower(question),
                'expiry|expiration|shelf life|expire|supplier|vendor|lead time|purchase order|'
                || 'po number|po tracking|po #|warehouse id|warehouse quantity|customer name|'
                || 'customer email|customer phone|customer address|credit card|'
                || 'safety stock level|current inventory on hand|live stock balance|'
                || 'real-time stock count')
            THEN 'unsupported'
            ELSE 'ok' END AS verdict
FROM assistant_questions
