WITH marked AS (
    SELECT *, customer_id IS NOT NULL AND row_number() OVER history > 1
              AND payment_method IS DISTINCT FROM lag(payment_method) OVER history AS switched
    FROM ({{dated_transactions}})
    WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, row_ordinal)
), methods AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month_label, payment_method,
           count(*) AS n_transactions, sum({{exact_amount}}) AS amount,
           count(*) FILTER (switched) AS n_switched_in
    FROM marked
    GROUP BY ALL
)
SELECT month_label, payment_method, n_transactions, amount::DOUBLE AS total_amount,
       n_transactions / sum(n_transactions) OVER whole_month AS transaction_share,
       amount::DOUBLE / nullif(sum(amount) OVER whole_month, 0)::DOUBLE AS amount_share,
       n_switched_in
FROM methods
WINDOW whole_month AS (PARTITION BY month_label)
