-- uses: transaction_names
WITH RECURSIVE total AS (SELECT count(DISTINCT order_id) AS n FROM transaction_names),
found AS (
    SELECT [name] AS items, list(order_id) AS orders
    FROM transaction_names
    GROUP BY name
    HAVING count(*) >= 10 AND 200 * count(*) >= (FROM total)
    UNION ALL
    SELECT list_append(items, name), list(order_id)
    FROM (SELECT items, unnest(orders) AS order_id FROM found)
    JOIN transaction_names USING (order_id)
    WHERE name > items[-1]
    GROUP BY items, name
    HAVING count(*) >= 10 AND 200 * count(*) >= (FROM total)
)
SELECT items,
       len(items)::INT AS set_size,
       len(orders) AS transactions,
       len(orders) / (FROM total) AS support
FROM found
