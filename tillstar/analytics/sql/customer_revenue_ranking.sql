WITH ranked AS (
    SELECT customer_id, sum(amount) AS revenue, row_number() OVER best_first AS revenue_rank,
           sum(sum(amount)) OVER best_first AS through, sum(sum(amount)) OVER () AS overall
    FROM ({{dated_amounts}})
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING sum(amount) > 0
    WINDOW best_first AS (ORDER BY sum(amount) DESC, customer_id)
)
SELECT customer_id, revenue::DOUBLE AS total_amount, revenue_rank,
       through::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE
           WHEN (through - revenue) * 100 < overall * 80 THEN 'A'
           WHEN (through - revenue) * 100 < overall * 95 THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
