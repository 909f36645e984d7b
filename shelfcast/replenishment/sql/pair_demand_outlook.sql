-- uses: forecast_recommendations
WITH pairs AS (
    SELECT store_id, product_id,
           arg_min(predicted_sales, dt) AS earliest,
           arg_max(predicted_sales, dt) AS latest,
           avg(predicted_sales) AS avg_demand,
           sum(actual_sales)::DOUBLE AS total_sales,
           stddev_samp(actual_sales) / greatest(avg(actual_sales), 0.1) AS variation
    FROM forecast_recommendations
    GROUP BY ALL
)
SELECT store_id, product_id,
       round_even(latest::DOUBLE, 0)::BIGINT AS next_day_demand,
       avg_demand,
       total_sales,
       100 * (latest - earliest) / greatest(earliest, 0.1) AS pct_change,
       CASE WHEN round(pct_change, 10) > 5 THEN 'Increasing'
            WHEN round(pct_change, 10) < -5 THEN 'Decreasing' ELSE 'Stable' END AS demand_change,
       variation,
       if(round(variation, 12) < 0.3, 'Stable', 'Changing') AS demand_pattern
FROM pairs
