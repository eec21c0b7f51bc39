WITH days AS (
    SELECT customer_id, transaction_date, arg_max(city, row_ordinal) AS city
    FROM ({{dated_transactions}})
    WHERE customer_id IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date)
            - row_number() OVER (PARTITION BY customer_id, city ORDER BY transaction_date) AS run
    FROM days
), runs AS (
    SELECT customer_id, city, min(transaction_date) AS valid_from, count(*) AS n_days
    FROM marked
    GROUP BY customer_id, city, run
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, city, valid_from,
       lead(valid_from) OVER in_order AS valid_to, n_days
FROM runs
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
