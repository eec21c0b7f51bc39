WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM shop_transactions)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
       a.n_buyers AS n_a, b.n_buyers AS n_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT customer_id) FROM bought)
           / (a.n_buyers * b.n_buyers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n_buyers, b.n_buyers
HAVING count(*) >= 5
