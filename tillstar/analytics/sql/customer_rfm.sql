WITH customers AS (
    SELECT customer_id, max(transaction_date) AS last_date, count(*) AS n_transactions,
           sum(amount) AS amount, count(*) OVER () AS n
    FROM ({{dated_amounts}})
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, (max(last_date) OVER () - last_date)::INTEGER AS recency_days, n_transactions,
       amount::DOUBLE AS total_amount,
       (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_transactions) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INTEGER AS m_score
FROM customers
