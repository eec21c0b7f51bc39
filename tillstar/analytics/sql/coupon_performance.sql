SELECT coalesce(nullif(coupon_code, ''), 'NO_COUPON') AS coupon_code, count(*) AS n_transactions,
       count(DISTINCT customer_id) AS n_customers,
       count(customer_id) FILTER (purchase_no = 1) AS n_first_purchases,
       sum({{exact_amount}})::DOUBLE AS total_amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, row_ordinal)
                  AS purchase_no
    FROM ({{dated_transactions}})
)
GROUP BY 1
