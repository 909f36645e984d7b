-- uses: forecast_recommendations
-- Each recommendation twice: under its product and under its store.
SELECT 'product' AS scope, product_id AS entity_id, * FROM forecast_recommendations
UNION ALL
SELECT 'store', store_id, * FROM forecast_recommendations
