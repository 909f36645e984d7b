-- uses: fact_daily_build
WITH sorted AS (
    SELECT count(*) AS n, list(sale_amount ORDER BY sale_amount) AS sales FROM fact_daily_build
),
interpolated AS (
    SELECT *,
           [sales[floor(place)::BIGINT + 1] * (1 - place % 1)
                + sales[ceil(place)::BIGINT + 1] * (place % 1)
            FOR place IN [0.950 * (n - 1), 0.990 * (n - 1), 0.999 * (n - 1)]] AS limits
    FROM sorted
)
SELECT n AS total_rows,
       round(limits[1], 4)::DOUBLE AS p95_sales,
       round(limits[2], 4)::DOUBLE AS p99_sales,
       round(limits[3], 4)::DOUBLE AS p999_sales,
       sales[-1] AS maximum_sales,
       coalesce(len([sale FOR sale IN sales IF sale > limits[2]]), 0) AS above_p99,
       coalesce(len([sale FOR sale IN sales IF sale > limits[3]]), 0) AS above_p999
FROM interpolated
