-- uses: scoped_recommendations
SELECT scope, entity_id, dt,
       round(sum(actual_sales), 1)::DOUBLE AS actual_sales,
       round(sum(predicted_sales), 1)::DOUBLE AS predicted_sales,
       round(sum(predicted_sales - actual_sales), 1)::DOUBLE AS difference,
       sum(recommended_reorder_qty)::BIGINT AS recommended_reorder_qty
FROM scoped_recommendations
GROUP BY ALL
