WITH purchases AS (
    SELECT *, min(transaction_date) OVER (PARTITION BY customer_id) AS first_date
    FROM ({{dated_transactions}})
    WHERE customer_id IS NOT NULL
), cells AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
           date_diff('month', first_date, transaction_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS n_customers, sum({{exact_amount}}) AS amount
    FROM purchases
    GROUP BY ALL
)
SELECT c.cohort_month, c.months_since, c.n_customers, f.n_customers AS cohort_size,
       c.n_customers / f.n_customers AS retention, c.amount::DOUBLE AS total_amount
FROM cells c JOIN cells f ON f.cohort_month = c.cohort_month AND f.months_since = 0
