-- uses: transaction_names
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS orders, count(DISTINCT order_id) OVER () AS n
    FROM transaction_names
),
pairs AS (
    SELECT one.name AS antecedent_product, other.name AS consequent_product,
           one.n::HUGEINT AS n, one.orders AS a, other.orders AS b, count(*) AS ab
    FROM counted AS one JOIN counted AS other USING (order_id)
    WHERE one.name <> other.name
    GROUP BY ALL
)
SELECT antecedent_product,
       consequent_product,
       round_even(1000000 * ab / n, 0) / 1000000 AS support,
       round_even(1000000 * ab / a, 0) / 1000000 AS confidence,
       round_even(1000000 * ab * n / (a * b), 0) / 1000000 AS lift,
       round_even(1000000 * (ab * n - a * b) / (n * n), 0) / 1000000 AS leverage,
       round_even(1000000 * (n - b) * a / nullif((a - ab) * n, 0), 0) / 1000000 AS conviction,
       n::BIGINT AS n_transactions
FROM pairs
WHERE 200 * ab >= n AND 100 * ab >= 15 * a AND ab * n >= a * b
