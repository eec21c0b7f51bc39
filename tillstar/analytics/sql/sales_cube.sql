SELECT grouping(year, city, payment_method, shipping_method)::INTEGER AS rolled_up,
       year, city, payment_method, shipping_method, count(*) AS n_transactions,
       sum(amount)::DOUBLE AS total_amount, sum(amount)::DOUBLE / count(amount) AS avg_amount
FROM (
    SELECT *, year(transaction_date)::INTEGER AS year, {{exact_amount}} AS amount
    FROM ({{dated_transactions}})
)
GROUP BY CUBE (year, city, payment_method, shipping_method)
HAVING count(*) > 0
