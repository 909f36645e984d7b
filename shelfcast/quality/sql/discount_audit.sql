-- uses: fact_daily_build
WITH members AS (
    SELECT 'all' AS band, 0 AS apart, discount FROM fact_daily_build
    UNION ALL
    SELECT CASE WHEN discount < 0 THEN 'negative' WHEN discount = 0 THEN 'zero'
                WHEN discount <= 1 THEN 'normal' ELSE 'above_one' END, 0, discount
    FROM fact_daily_build
    UNION ALL
    SELECT 'value', discount, discount FROM fact_daily_build WHERE discount > 1
)
SELECT band,
       min(discount) AS min_discount,
       max(discount) AS max_discount,
       round(10000 * sum(discount) / count(*)) / 10000 AS avg_discount,
       count(*) AS row_count,
       round(10000 * count(*) / (SELECT count(*) FROM fact_daily_build)) / 100 AS share_pct
FROM members
GROUP BY band, apart
