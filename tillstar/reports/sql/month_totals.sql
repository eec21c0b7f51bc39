-- The monthly sums of the relation "records".
SELECT strftime(transaction_date, '%Y-%m') AS month_label, {{month_number}} AS x,
       sum({{exact_amount}})::DOUBLE AS y
FROM records
WHERE transaction_date IS NOT NULL AND isfinite(total_amount)
GROUP BY ALL
