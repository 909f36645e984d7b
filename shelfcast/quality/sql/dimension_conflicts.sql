-- uses: raw_datasets
SELECT dataset,
       if(attribute = 'city_id', 'store', 'product') AS entity,
       if(attribute = 'city_id', store_id, product_id) AS entity_id,
       attribute,
       count(DISTINCT seen) AS value_count,
       list(DISTINCT seen ORDER BY seen) AS seen_values
FROM raw_datasets
UNPIVOT (seen FOR attribute IN (
    city_id, management_group_id, first_category_id, second_category_id, third_category_id
))
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
