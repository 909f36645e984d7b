-- uses: standing_reports
SELECT *, count(*) OVER (PARTITION BY city_id) AS stores_in_city
FROM (SELECT store_id, arg_max(city_id, record_id) AS city_id FROM standing_reports GROUP BY ALL)
