SELECT city,
       (row_number() OVER (PARTITION BY city ORDER BY sum(amount) DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, sum(amount)::DOUBLE AS total_amount, count(*) AS n_transactions
FROM ({{dated_amounts}})
WHERE product_id IS NOT NULL
GROUP BY city, product_id
QUALIFY sales_rank <= 5
