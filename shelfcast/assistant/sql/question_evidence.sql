-- uses: question_intents, question_guardrails, question_routing
-- uses: forecast_recommendations, dim_store_build
WITH requests AS (
    SELECT DISTINCT
           question_id,
           topic,
           coalesce(product_id, asked_product) AS product,
           coalesce(store_id, asked_store) AS store,
           (product IS NULL OR product IN (SELECT product_id FROM dim_product_build))
               AND (store IS NULL OR store IN (SELECT store_id FROM dim_store_build)) AS known,
           topic <> 'detail' AND product IS NOT NULL AND store IS NOT NULL AS about_pair
    FROM assistant_questions
    JOIN question_intents USING (question_id)
    JOIN question_guardrails USING (question_id)
    JOIN question_routing USING (question_id)
    WHERE verdict = 'ok' AND topic IN ('risk', 'reason', 'quantity', 'detail')
),
graded AS (
    SELECT *, list_position(['HIGH', 'MEDIUM', 'LOW'], stockout_risk) AS grade
    FROM forecast_recommendations
),
subjects AS (SELECT DISTINCT topic, product, store, about_pair FROM requests WHERE known),
candidates AS (
    SELECT *, 0 AS worst, 0 AS largest
    FROM subjects JOIN graded ON product_id = product AND store_id = store
    WHERE about_pair
    UNION ALL
    SELECT *, if(topic IN ('risk', 'detail'), grade, 0), recommended_reorder_qty
    FROM subjects JOIN graded ON product_id = product
    WHERE NOT about_pair
    UNION ALL
    SELECT *, grade, recommended_reorder_qty
    FROM subjects JOIN graded ON store_id = store
    WHERE product IS NULL AND topic = 'detail'
    UNION ALL
    SELECT *, 0, recommended_reorder_qty
    FROM subjects JOIN graded ON if(topic = 'risk', stockout_risk, replenishment_priority) = 'HIGH'
    WHERE product IS NULL AND topic <> 'detail'
),
picks AS (
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY topic, product, store
        ORDER BY worst, largest DESC, dt DESC, store_id, product_id
    ) = 1
)
SELECT question_id,
       requests.topic,
       CASE WHEN NOT known THEN 'not_found' WHEN dt IS NULL THEN 'no_data' ELSE 'answered' END
           AS outcome,
       store_id, product_id, dt, stockout_risk, predicted_sales, recommended_reorder_qty,
       replenishment_priority
FROM requests
LEFT JOIN picks ON picks.topic = requests.topic
    AND picks.product IS NOT DISTINCT FROM requests.product
    AND picks.store IS NOT DISTINCT FROM requests.store
