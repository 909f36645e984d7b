-- uses: feature_table_build, dim_product_build
-- The common measures for every way of slicing the facts. Means and rates are scaled to whole
-- numbers before the division, so that a value on a rounding boundary stays exactly on it.
WITH sliced AS (
    SELECT *, unnest([
        {slice: 'day', member: dt::VARCHAR},
        {slice: 'weekday', member: dayname(dt)},
        {slice: 'store', member: store_id::VARCHAR},
        {slice: 'product', member: product_id::VARCHAR},
        {slice: 'management_group', member: management_group_id::VARCHAR},
        {slice: 'first_category', member: first_category_id::VARCHAR},
        {slice: 'second_category', member: second_category_id::VARCHAR},
        {slice: 'third_category', member: third_category_id::VARCHAR},
        {slice: 'discount', member: CASE WHEN discount = 1 THEN 'No Discount'
                                         WHEN discount < 1 THEN 'Discount Applied'
                                         ELSE 'Above 1' END},
        {slice: 'holiday', member: holiday_flag::VARCHAR},
        {slice: 'activity', member: activity_flag::VARCHAR},
        {slice: 'rain', member: rain_category},
        {slice: 'temperature', member: temperature_category},
        {slice: 'stockout', member: stockout_flag::VARCHAR},
        {slice: 'severity', member: CASE WHEN total_stockout_hours = 0 THEN 'No Stockout'
                                         WHEN total_stockout_hours <= 6 THEN 'Low (1-6h)'
                                         WHEN total_stockout_hours <= 12 THEN 'Medium (7-12h)'
                                         WHEN total_stockout_hours <= 18 THEN 'High (13-18h)'
                                         ELSE 'Severe (19-24h)' END}
    ], recursive := true)
    FROM feature_table_build JOIN dim_product_build USING (product_id)
)
SELECT slice,
       member,
       count(*) AS observations,
       count(DISTINCT product_id) AS products,
       count(DISTINCT store_id) AS stores,
       min(day_of_week) AS first_weekday,
       round(sum(sale_amount), 2)::DOUBLE AS total_sales,
       round(10000 * sum(sale_amount) / count(*)) / 10000 AS avg_sales,
       round(10000 * sum(total_stockout_hours) / count(*)) / 10000 AS avg_stockout_hours,
       sum(total_stockout_hours)::BIGINT AS total_stockout_hours,
       count(*) FILTER (stockout_flag) AS stockout_observations,
       round(10000 * stockout_observations / count(*)) / 100 AS stockout_rate_pct,
       count(*) FILTER (sale_amount = 0) AS zero_sales_observations,
       round(10000 * zero_sales_observations / count(*)) / 100 AS zero_sales_pct
FROM sliced
GROUP BY slice, member
