SELECT row_ordinal, customer_id, row_number() OVER history AS purchase_no,
       (transaction_date - lag(transaction_date) OVER history)::INTEGER AS days_since_previous,
       (sum(amount) OVER history)::DOUBLE AS running_amount,
       (sum(amount) OVER lately)::DOUBLE AS amount_30d
FROM ({{dated_amounts}})
WHERE customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, row_ordinal),
       lately AS (PARTITION BY customer_id ORDER BY transaction_date
                  RANGE INTERVAL 29 DAYS PRECEDING)
